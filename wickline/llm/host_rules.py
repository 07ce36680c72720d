"""Quality rules judged per document and per host.

Each document is measured over its whole text and held against a set of rules.
Failures are then counted by host, and every host's failure rates are shrunk
towards the rate of all hosts with a beta prior fitted to the hosts themselves,
so that a host with few documents isn't judged by a few bad ones. Documents of
a host whose shrunk rate is too high are dropped with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.tables import materialised

SPACE = r" \t\n\u000B\u000C\r"

#: Rules by name: SQL over the measures that is true for a document that fails.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
#: Rules that drop a document by themselves.
DOCUMENT_RULES = ("too_short", "repetitive")
#: A host is dropped when the shrunk rate of any rule is above this.
MAX_HOST_RATE = 0.5


def repeated_window_words(words: str, width: int) -> Column:
    """Words of array column ``words`` that lie in a ``width``-word window found twice or more in it.

    Window hashes are sorted together with their positions, packed into one
    long each, so that equal windows become neighbours.
    """
    hashes = f"transform(sequence(0, size({words}) - {width}), i -> xxhash64({', '.join(f'{words}[i + {k}]' for k in range(width))}))"
    return F.expr(f"""
        CASE WHEN size({words}) < {width} THEN 0L ELSE
        aggregate(array({hashes}), 0L, (none, h) ->
          CASE WHEN size(array_distinct(h)) = size(h) THEN 0L ELSE
          aggregate(array(shiftleft(1L, length(bin(size(h))))), 0L, (none2, span) ->
            aggregate(array(sort_array(transform(h, (x, i) -> (x & -span) | i))), 0L, (none3, s) ->
              aggregate(array(sort_array(filter(transform(s, (p, k) -> CASE
                    WHEN h[int(p & (span - 1))] = get(h, int(get(s, k - 1) & (span - 1)))
                      OR h[int(p & (span - 1))] = get(h, int(get(s, k + 1) & (span - 1)))
                    THEN p & (span - 1) END), p -> p IS NOT NULL))), 0L, (none4, at) ->
                aggregate(transform(at, (p, k) -> least({width}L, coalesce(get(at, k + 1) - p, {width}L))), 0L, (n, x) -> n + x))))
          END)
        END""")


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules use; a NULL text has no words.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line.
    """
    return (
        docs.withColumn("_text", F.coalesce(text, F.lit("")))
        .withColumn("_trim", F.expr(f"trim(BOTH '{SPACE}' FROM _text)"))
        .withColumn("_words", F.expr(r"IF(_trim = '', array(), split(_trim, '[\\x20\\x09-\\x0D]+'))"))
        .withColumn("_lines", F.expr(r"filter(split(_text, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_window_words("_words", 3),
            }
        )
        .drop("_text", "_trim", "_words", "_lines")
    )


def host_failure_rates(measured: DataFrame, host: str, rules: dict[str, str]) -> DataFrame:
    """For each host, the posterior mean failure rate of each rule (one column per rule).

    The prior of a rule is the beta distribution whose mean and variance are
    those of the hosts' own rates. With one host, or no variance between hosts,
    the prior is as strong as all documents of an average host. Documents
    without a host are left out.
    """
    counts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count("*").alias("_n"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()])
    )
    moments = counts.agg(
        F.avg("_n").alias("_size"),
        *[F.avg(F.col(r) / F.col("_n")).alias(f"_mean_{r}") for r in rules],
        *[F.var_pop(F.col(r) / F.col("_n")).alias(f"_var_{r}") for r in rules],
    )
    rates = []
    for r in rules:
        mean, var = F.col(f"_mean_{r}"), F.col(f"_var_{r}")
        fitted = mean * (1 - mean) / F.nullif(var, F.lit(0.0)) - 1
        strength = F.coalesce(F.greatest(fitted, F.lit(1.0)), F.col("_size"))
        rates.append(((F.col(r) + mean * strength) / (F.col("_n") + strength)).alias(r))
    return counts.join(F.broadcast(moments)).select(host, *rates)  # moments is a single row


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    rules: dict[str, str] = RULES,
    document_rules: tuple[str, ...] = DOCUMENT_RULES,
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """Measure documents and add ``base_failed`` and ``kept``.

    A document is kept if it passes the document rules and its host's shrunk
    failure rates are all within ``max_host_rate``. Documents without a host
    are judged by the document rules alone.
    """
    failed = F.expr(" OR ".join(f"({rules[r]})" for r in document_rules))
    measured = materialised(measure_text(docs).drop("text").withColumn("base_failed", failed), "measures")
    rates = host_failure_rates(measured, host, rules)
    hosts = rates.select(host, (F.greatest(*rules, F.lit(0.0)) <= max_host_rate).alias("_host_kept"))
    return measured.join(hosts, host, "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce("_host_kept", F.lit(True))
    )


def judge_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document, with its source as the host."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
