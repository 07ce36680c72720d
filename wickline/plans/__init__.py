"""Named queries and jobs, each a function of ``(spark, data_dir)`` or of explicit folders.

- ``dashboard``: screens and dashboard aggregations over the daily metrics
- ``series``: time-series analytics over the clean daily series
- ``trade_feed``: reports over the trade feed
- ``quality``, ``ingest``: data-quality reports, landing and loading files
- ``daily_job``: daily_range, publishing, the daily run, full refresh, merge
- ``streams``: the trade feed consumed as a stream
- ``models``: classifiers, clusters and forecasts over daily metrics
"""
