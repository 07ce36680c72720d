"""Reading and writing: input tables, CSV files as numbered lines, and the
atomically replaced Parquet tables of a warehouse folder."""
