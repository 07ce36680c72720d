"""wickline: candlestick market analytics on Apache Spark.

The package turns raw vendor candle files, raw candle tables and a raw trade
feed into the per-candle trading metrics a dashboard or a trading bot reads,
plus the screens, time-series analytics, trade-feed reports, table jobs and
streaming jobs built around them. Everything is expressed with the DataFrame
API so Catalyst plans it and executors run it; nothing passes whole through
the Spark driver.

Layout:

- ``functions``: Column expressions (candle metrics, UTC time helpers, CSV text).
- ``operators``: DataFrame to DataFrame transforms (snapshots, clean series,
  windows, trade aggregation, statistics).
- ``sources``: reading the raw tables, landing CSV files, atomic table writes.
- ``plans``: the named queries and the daily jobs, each a function of
  ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over the trade feed.
"""

__version__ = "0.1.0"
