"""Sharding, URL rules, components, languages and the whole pipeline."""

from __future__ import annotations

import os

import corpus_pipeline
from wickline.llm import components, language, shards, url_rules


def test_new_shard_takes_records_only_for_itself(spark):
    keys = spark.range(3000).withColumnRenamed("id", "k").withColumn("shard", shards.F.lit("old"))
    before = {r.k: (r.shard, r.slot) for r in shards.shard_records(keys, "k", [1, 1, 2]).collect()}
    after = {r.k: r.shard for r in shards.shard_records(keys, "k", [1, 1, 2, 1]).collect()}
    assert all(after[k] in (s, 3) for k, (s, _) in before.items())
    sizes = [0, 0, 0]
    for shard in range(3):
        slots = sorted(slot for s, slot in before.values() if s == shard)
        assert slots == list(range(len(slots)))
        sizes[shard] = len(slots)
    assert 1300 < sizes[2] < 1700
    repeated = spark.createDataFrame([(None,), (None,), (1,), (1,)], "k long")
    assert shards.shard_records(repeated, "k", [1, 1]).count() == 4


def test_components_reach_the_smallest_node(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(60, 90)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(21)} | {
        i: 50 for i in [50, *range(60, 90)]
    }


def test_block_spreads_to_aliases_but_not_over_an_allow(spark):
    link = '<html><link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://shop.com/de/1", link("https://plain.net/x")),
        (2, "https://plain.net/x?a=1", None),
        (3, "http://other.net/y/", '<meta http-equiv="refresh" content="0; url=http://plain.net/x">'),
        (4, "http://good.com/fr/2", link("http://alias.net/")),
        (5, "http://alias.net", link("http://bad.com/de/3")),
        (6, "http://bad.com/de/3", None),
        (7, None, None),
        (8, "nothing", "<p>"),
        (9, "http://A.Example.ORG/en/12#t", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages.drop("html"), url_rules.alias_links(pages)).collect()}
    assert [got[k].verdict for k in range(1, 10)] == [
        "block", "block", "block", "allow", "allow", "block", "allow", "allow", "block",
    ]
    assert (got[9].host, got[9].path, got[9].rule) == ("a.example.org", "/en/12", "example.org/en/1")
    assert (got[7].host, got[7].path, got[7].rule) == ("", "", None)


def test_every_link_of_a_page_counts(spark):
    html = '<link rel="canonical" href="http://a.net/"><link rel="canonical" href="/b">'
    html += '<meta http-equiv="refresh" content="0; url=http://c.net/d">'
    pages = spark.createDataFrame([(1, "http://shop.com/x", html)], "page_id long, url string, html string")
    links = {tuple(r) for r in url_rules.alias_links(pages).collect()}
    assert links == {("shop.com/x", to) for to in ("a.net", "shop.com/b", "c.net/d")}


def test_language_of_held_out_documents(spark, sf001, no_docs):
    found = language.identify_documents(spark, sf001)
    right = found.where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    share = right.selectExpr("avg(CAST(lang = lang_pred AS int)) AS share").first()["share"]
    assert share > 0.97
    model = language.train(no_docs)
    odd = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}


def test_pipeline_keeps_columns_until_the_last_stage(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, now = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = corpus_pipeline.materialised(stage(spark, now, folder), "stage")
        assert now.columns == columns
    kept = {r.doc_id for r in now.select("doc_id").collect()}
    packed = corpus_pipeline.STAGES[-1][1](spark, now, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
    assert 0.7 * docs.count() < len(kept) < docs.count()
