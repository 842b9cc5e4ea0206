"""Quality rules for documents, and for the hosts they come from.

Each document is measured and checked by itself. Failures are then summed by host, each host's
failure rate is shrunk towards the rate of all hosts with an empirical beta prior, and hosts whose
shrunk rate is too high lose all their documents. Built from Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.llm.frames import saved

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs less the text, with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long).

    n_repeat_words counts the words in 3-word windows that occur twice or more in the text. Window hashes
    are sorted together with their places, which puts equal windows side by side;
    the words they cover then follow from the gaps between their places. A null text has no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, GAP), lambda w: w != "")
    lines = F.transform(F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line))
    own = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", text}
    measured = docs.select(
        *(c for c in docs.columns if c not in own),
        F.length(F.regexp_replace(body, GAP, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"), F.transform(words, lambda w: F.xxhash64(w)).alias("_words"),
    )
    measured = measured.select(
        *(c for c in measured.columns if c != "_lines"), F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    measured = measured.withColumn("_windows", F.when(F.col("n_words") > 2, F.expr("""
        sort_array(transform(slice(_words, 3, size(_words)), (w, i) -> struct(xxhash64(_words[i], _words[i + 1], w) AS hash, bigint(i) AS place)))
    """)))
    measured = measured.withColumn("_places", F.expr("""
        sort_array(transform(
            filter(_windows, (w, i) -> w.hash = get(_windows, i - 1).hash OR w.hash = get(_windows, i + 1).hash), w -> w.place))
    """))
    covered = F.expr("aggregate(_places, named_struct('n', 0L, 'end', 0L), (a, p) -> named_struct('n', a.n + p + 3 - greatest(p, a.end), 'end', p + 3), a -> a.n)")
    return measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("_words", "_windows", "_places")


def fails(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or repetitive: the rule that a measured document breaks by itself."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def host_rates(hosts: DataFrame) -> DataFrame:
    """hosts (n_docs, n_failed) with `rate`: the failure rate under a beta prior fitted to all hosts.

    The prior has the mean and variance of the hosts' rates (method of moments). If the rates do not
    vary beyond what chance gives, the prior is as strong as an average host; without hosts nothing is computed.
    """
    own = F.col("n_failed") / F.col("n_docs")
    mean, spread, size = hosts.agg(F.avg(own), F.var_samp(own), F.avg("n_docs")).first()
    if mean is None:
        return hosts.withColumn("rate", F.lit(None).cast("double"))
    noise = mean * (1 - mean) / size
    excess = (spread or 0.0) - noise
    strength = min(size, max(1.0, mean * (1 - mean) / excess - 1)) if excess > 0 else size
    return hosts.withColumn("rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def host_verdicts(docs: DataFrame, host: str = "source", text: str = "text", max_rate: float = 0.5, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """docs less the text, with their measures, base_failed, host_rate and kept.

    kept is false for documents that fail by themselves and for all documents of hosts whose shrunk failure
    rate is over max_rate. Documents without a host form no host and are judged by themselves
    (host_rate null). An empty table gives an empty result.
    """
    rows = saved(measures(docs, text).withColumn("base_failed", fails(min_words, max_repeat_percent)), "measured-documents")
    hosts = rows.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rates = host_rates(hosts).select("_host", F.col("rate").alias("host_rate"))
    return rows.join(rates, F.col(host) == F.col("_host"), "left").drop("_host").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate))
