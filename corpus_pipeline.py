"""From raw documents to packed training windows: five steps, each run over all that the one before kept."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.contamination import find_contamination, remove_spans
from wickline.llm.encoding import read_tokenizer
from wickline.llm.language import UNKNOWN, identify, train
from wickline.llm.mixture import LEAST_PIECE, pack_documents
from wickline.llm.near_duplicates import near_duplicate_groups
from wickline.llm.secret_ledger import find_secrets, hide_secrets
from wickline.llm.tables import column, materialised, with_full_key
from wickline.session import work_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Documents whose most likely language is less likely than this are dropped; short texts of one language pass.
MIN_LANGUAGE_SCORE = 0.4


#: Columns that the steps know. Any others ride along out of their sight, whatever their names.
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Make a step return the columns it was given, with those it doesn't know untouched."""

    @wraps(stage)
    def whole(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: column(c) for c in docs.columns}
        others = [found for c, found in names.items() if c not in KNOWN]
        packed = docs.select(*(c for c in names if c in KNOWN), *([F.struct(*others).alias("others")] if others else []))
        found = stage(spark, packed, sf_dir)
        return found.select(*(c if c in KNOWN else F.col("others")[c].alias(c) for c in names))

    return whole


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus is labelled with."""
    found = identify(docs, train(docs), keep_text=True)
    kept = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(kept).select(*docs.columns)


@keeps_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep the document with the smallest id; those without an id come last."""
    placed = with_full_key(docs, "doc_id", "_place")
    groups = near_duplicate_groups(placed, key="_place")
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_place")).distinct()
    return placed.join(firsts.hint("shuffle_hash"), "_place", "left_semi").select(*docs.columns)


@keeps_columns
def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents; drop documents of which nothing is left."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = F.size("found.spans") > 0
    cut = remove_spans(F.col("text"), F.col("found.spans"))
    changed = found.withColumn("text", F.when(hit, cut).otherwise(F.col("text")))
    changed = changed.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.where(~hit | F.col("text").rlike(r"[\p{L}\p{N}]")).select(*docs.columns)


@keeps_columns
def hide_all_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of every secret."""
    found = find_secrets(docs, work_folder(spark, "secret-ledger"))
    hit = F.size("secrets") > 0
    changed = found.withColumn("text", hide_secrets("text"))
    changed = changed.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training windows, each with the corpus's mixture of sources."""
    return pack_documents(docs, read_tokenizer(TOKENIZER), END_ID, least_piece=LEAST_PIECE)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scan", hide_all_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
