"""Incremental secret scans over content-addressed texts.

Every text is named by the SHA-256 of its content. A ledger in shared storage
records which text was scanned under which version of which rule; a run scans
only the pairs it lacks, once for all paths or versions that hold the same
text, appends what it found and joins all findings back to the paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.session import work_folder

LEDGER_SCHEMA = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"
NO_SPANS = "CAST(array() AS array<struct<start:int,end:int>>)"


@dataclass(frozen=True)
class SecretRule:
    """A pattern in Java's syntax and the least length of its value (``group``) for a match to count.

    ``hint`` is a cheaper pattern found in every text that holds such a match.
    Raise ``version`` when the rule changes; every text is then scanned anew for it.
    """

    name: str
    pattern: str
    group: int
    least: int
    hint: str
    version: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 18, "AKIA[A-Z0-9]{14}"),
    SecretRule("hex", "[0-9a-f]+", 0, 16, "[0-9a-f]{16}"),
)


def match_spans(text: str, rule: SecretRule) -> Column:
    """Leftmost non-overlapping matches of a rule as start and end (exclusive) in characters.

    The texts between matches give the positions. Texts without a long enough
    value anywhere skip that work.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    found = F.aggregate(
        F.arrays_zip(between.alias("gap"), matches.alias("size"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), F.expr(NO_SPANS).alias("spans")),
        lambda seen, m: F.struct(
            (seen["at"] + m["gap"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
            F.when(
                m["value"] >= rule.least,
                F.concat(
                    seen["spans"],
                    F.array(
                        F.struct(
                            (seen["at"] + m["gap"]).alias("start"), (seen["at"] + m["gap"] + m["size"]).alias("end")
                        )
                    ),
                ),
            )
            .otherwise(seen["spans"])
            .alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    return F.when(F.col(text).rlike(rule.hint), found).otherwise(F.expr(NO_SPANS))


def scan_new(texts: DataFrame, text: str, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Bring the ledger folder up to date with ``texts`` and return it.

    ``ledger`` is a folder that is created when missing. A text seen before is
    scanned only for rules or versions that it has no entry for. NULL texts are
    scanned as empty ones.
    """
    spark = texts.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    wanted = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
    named = texts.select(F.coalesce(text, F.lit("")).alias("_text")).select(F.sha2("_text", 256).alias("blob"), "_text")
    unseen = (
        named.select("blob")
        .distinct()
        .select("blob", F.inline(wanted))
        .join(known, ["blob", "rule", "version"], "left_anti")
        .groupBy("blob")
        .agg(F.collect_set("rule").alias("_rules"))
    )
    one = named.groupBy("blob").agg(F.any_value("_text").alias("_text"))
    todo = one.join(unseen, "blob")
    entries = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.version).alias("version"),
            F.when(F.array_contains("_rules", r.name), match_spans("_text", r)).alias("spans"),
        )
        for r in rules
    ]
    todo.select("blob", F.inline(F.array(*entries))).where("spans IS NOT NULL").write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def find_secrets(
    docs: DataFrame, ledger: str, text: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """Scan what the ledger lacks and add ``secrets`` to every row of ``docs``.

    ``secrets`` holds rule, start and end (exclusive, in characters) of each
    finding, by start and then in the order of the rules; it is empty where
    nothing is found or the text is NULL. A column of that name is replaced.
    """
    known = scan_new(docs, text, ledger, rules)
    current = F.create_map(*[x for k, r in enumerate(rules) for x in (F.lit(f"{r.name}:{r.version}"), F.lit(k))])
    findings = (
        known.withColumn("_order", current[F.concat_ws(":", "rule", "version")])
        .where("_order IS NOT NULL AND size(spans) > 0")
        .select("blob", "rule", "_order", F.inline("spans"))
        .distinct()
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("start", "_order", "end", "rule"))).alias("secrets"))
        .select(F.col("blob").alias("_blob"), "secrets")
    )
    return (
        docs.drop("secrets")
        .withColumn("_blob", F.sha2(F.coalesce(text, F.lit("")), 256))
        .join(findings, "_blob", "left")
        .drop("_blob")
        .withColumn(
            "secrets",
            F.expr("transform(coalesce(secrets, array()), s -> named_struct('rule', s.rule, 'start', s.start, 'end', s.end))"),
        )
    )


def hide_secrets(text: str, secrets: str = "secrets", mark: str = "[secret]") -> Column:
    """The text with every run of overlapping secrets replaced by ``mark``."""
    cut = F.aggregate(
        secrets,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(
                s["start"] >= done["at"],
                F.concat(
                    done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)
                ),
            )
            .otherwise(done["out"])
            .alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        ),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(secrets) > 0, cut).otherwise(F.col(text))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, scanned through a new ledger in the shared working folder.

    Spans read ``kind:start:end``, joined by commas; ``base_sha256`` is their hash.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, work_folder(spark, "secret-ledger"))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    counts = [F.expr(f"CAST(size(filter(secrets, s -> s.rule = '{r.name}')) AS long)").alias(f"n_{r.name}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
