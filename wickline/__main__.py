"""Command-line entry points, for use with spark-submit or a scheduler.

    spark-submit --py-files wickline.zip wickline/__main__.py daily-run \
        --source S --raw R --warehouse W [--run-id ID] [--grain day]
    spark-submit --py-files wickline.zip wickline/__main__.py stream-trades \
        --source TRADES --work FOLDER [--max-files N] [--every SECONDS]

Both read ``spark.checkpoint.dir`` from the session for their working data;
set it to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("wickline").getOrCreate()
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(ckpt)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wickline")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("daily-run", help="land, load, transform and publish the vendor candle files")
    run.add_argument("--source", required=True, help="folder of vendor CSV files")
    run.add_argument("--raw", required=True, help="raw zone folder")
    run.add_argument("--warehouse", required=True, help="root folder of the tables")
    run.add_argument("--run-id", default=None, help="reuse to resume a stopped run")
    run.add_argument("--grain", default="day", choices=("day", "month", "year"))

    stream = sub.add_parser("stream-trades", help="consume new trade files into candles, trades and alerts")
    stream.add_argument("--source", required=True, help="folder (or file) of trade Parquet files")
    stream.add_argument("--work", required=True, help="folder for the stream tables and progress")
    stream.add_argument("--max-files", type=int, default=None)
    stream.add_argument("--every", type=int, default=None, help="keep running, one batch every N seconds")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = _session()
    if args.command == "daily-run":
        from wickline.plans.daily_job import DailyRunConfig, run_daily

        config = DailyRunConfig(args.source, args.raw, args.warehouse, grain=args.grain)
        out = run_daily(spark, config, args.run_id)
        logging.getLogger("wickline").info("published %d rows", out.count())
    else:
        from wickline.plans.streams import consume_trades

        tables = consume_trades(spark, args.source, args.work, args.max_files, args.every)
        logging.getLogger("wickline").info("%d distinct trades so far", tables.trades().count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
