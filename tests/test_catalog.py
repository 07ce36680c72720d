"""Tables of a named database: replaced at once, read by name, profiled as found."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wickline.operators import screens
from wickline.plans import named_tables
from wickline.sources import catalog


@pytest.fixture()
def database(spark):
    name = f"trial_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, name)
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_match_sql_and_a_second_run_changes_nothing(spark, data_root, database, folder):
    d = f"{data_root}/{folder}"
    for _ in range(2):
        found = named_tables.named_warehouse_tables(spark, d, database)
        assert_same(found, duck(d), named_tables.NAMED_WAREHOUSE_TABLES_SQL)
    assert len(catalog.versions(spark, f"{database}.daily_range")) == 2


def test_failed_write_leaves_the_table_as_it_was(spark, database):
    name = f"{database}.numbers"
    catalog.replace_table(spark.range(3).toDF("n"), name)
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("n"))
    with pytest.raises(Exception, match="stop"):
        catalog.replace_table(failing, name)
    assert sorted(r.n for r in spark.table(name).collect()) == [0, 1, 2]
    before = spark.table(name)
    catalog.replace_table(spark.range(10, 12).toDF("m"), name)
    assert before.count() == 3 and spark.table(name).columns == ["m"]


def test_profile_counts_odd_numbers_once(spark, database):
    name = f"{database}.odd"
    rows = [(0.0, "a", 1), (-0.0, "A", 1), (float("nan"), None, 2), (float("nan"), "a ", 2), (None, "a", 2)]
    catalog.replace_table(spark.createDataFrame(rows, "`a price` double, t string, part int"), name, partition_by=("part",))
    found = [(r.position, r.column_name, r.data_type, r.row_count, r.null_count, r.distinct_count) for r in catalog.profile_table(spark, name).collect()]
    assert found == [(1, "a price", "double", 5, 1, 2), (2, "t", "string", 5, 1, 3)]


def test_screens_prune_the_published_table(spark, data_root, database):
    rows = spark.read.parquet(f"{data_root}/sf0.001/ohlc_rows.parquet")
    name = named_tables.run(spark, rows, database)[-1]
    day = screens.metrics_on(named_tables.published(spark, name), "2026-06-18")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "period" in plan.split("PartitionFilters: [")[1].split("]")[0]
    whole = spark.table(name).where("interval = '1d' AND to_date(date) = '2026-06-18'")
    assert day.where("interval = '1d'").count() == whole.count() > 0
