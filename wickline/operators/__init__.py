"""DataFrame transforms: snapshots and clean series, screens, time series, trade
feed, statistics, data quality, landed files and models.

Each function takes and returns DataFrames and reads or writes nothing; the
plans in ``wickline.plans`` wire them to tables.
"""
