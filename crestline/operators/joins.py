"""Joins Spark has no single operator for.

`next_event` is an as-of join: for each starting row, the earliest ending row at or after it on the same
key. A per-key window alone would put a hot key in one task, so time is cut into chunks: a
running minimum answers within each (key, chunk), and one row per chunk answers for the chunks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.sources.storage import saved


def next_event(events: DataFrame, key: str, ts: str, starts: Column, ends: Column, out: str, chunk: str = "day") -> DataFrame:
    """The rows where `starts` holds, with `out`: the earliest `ts` at or after their own, of a row with the same key
    where `ends` holds, else NULL. A NULL key or time matches nothing.

    The events are read and shuffled once. What is kept of them is written, as both steps read it."""
    rows = events.select(F.struct("*").alias("row"), F.col(key).alias("k"), F.col(ts).alias("t"), starts.alias("start"), ends.alias("end"))
    rows = rows.where("start OR (end AND k IS NOT NULL AND t IS NOT NULL)").withColumn("chunk", F.date_trunc(chunk, "t"))
    # From the latest time back; rows of equal time count as one, so "at or after" includes them.
    back = Window.partitionBy("k", "chunk").orderBy(F.desc("t"))
    seen = F.min(F.when(F.col("end"), F.col("t"))).over(back.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns({"soonest": seen, "last": F.lead(F.lit(1)).over(back).isNull()})
    kept = saved(rows.where("start OR last").drop("end", "t"), "next_event")

    # The last row of a chunk has seen all of it.
    chunks = kept.where("last AND k IS NOT NULL").select("k", "chunk", "soonest")
    before = Window.partitionBy("k").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    later = chunks.select("k", "chunk", F.min("soonest").over(before).alias("later")).where("later IS NOT NULL")
    joined = kept.where("start").join(later, ["k", "chunk"], "left")
    return joined.select("row.*", F.when(F.col("k").isNotNull(), F.coalesce("soonest", "later")).alias(out))


def id_lookup(keys: DataFrame, accounts: DataFrame, key: str, account_id: str, out: str) -> DataFrame:
    """The largest account id per key, keeping every account: accounts whose key matches no
    row of `keys` collapse into one group with a NULL key.

    Accounts are reduced to one per key before the join, so a key with very many of them is no burden."""
    k = keys.select(F.col(key).alias("_lk")).distinct()
    largest = accounts.groupBy(key).agg(F.max(account_id).alias(out))
    joined = k.join(largest, k["_lk"] == largest[key], "right")
    return joined.groupBy(F.col("_lk").alias(key)).agg(F.max(out).alias(out))


def union_tagged(frames: dict[str, DataFrame], label: str | None = "source") -> DataFrame:
    """Stack frames by column name, optionally labelling each row with its frame's name."""
    parts = []
    for name, df in frames.items():
        parts.append(df.withColumn(label, F.lit(name)) if label else df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several single-row frames, with no join: the frames
    are stacked by name and folded with one aggregate (each column is set in one row only).
    A frame with no row leaves its columns NULL."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
