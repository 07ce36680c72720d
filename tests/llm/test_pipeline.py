"""The whole corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

import corpus_pipeline
from wickline.session import checkpoint_dir


def test_clashing_columns_ride_along_to_packing(spark, odd_docs, tmp_path):
    names = ["_blob", "found", "secrets", "lang_pred", "score", "_place", "others", "a.b"]
    docs = odd_docs.drop("row").withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    benchmark = spark.createDataFrame([("b1", "words that no document has")], "item_id string, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        for row in kept.collect():
            assert all(row[name] == f"{name}{row.doc_id}" for name in names)

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    given = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in packed.select("doc_id").collect()} <= given and packed.count()


def test_pipeline_of_no_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_no_step_holds_two_python_workers_in_a_task(spark, odd_docs, tmp_path):
    benchmark = spark.createDataFrame([("b1", "words that no document has")], "item_id string, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        plan = stage(spark, odd_docs.drop("row"), str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall("MapInArrow|EvalPython", plan)) <= 1, name


def test_benchmark_removal_writes_no_copy_of_the_corpus(spark, tmp_path):
    passage = " ".join(f"word{k}" for k in range(12))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"Before, {passage.upper()}! After", f"({passage})", "Nothing of it.", None]
    docs = spark.createDataFrame([(k, t, len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    kept = sorted(map(tuple, corpus_pipeline.remove_benchmarks(spark, docs, str(tmp_path)).collect()))
    assert kept == [(0, "Before, ! After", 15), (2, "Nothing of it.", 14), (3, None, 0)]
    assert set(os.listdir(folder)) == before
