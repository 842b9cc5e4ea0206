"""Top-k per key and positions within a group.

`row_number() ... = 1` lets Spark insert a partial group limit before the shuffle, so a key
holding a third of all rows still sends only its top row from each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """The first row per key under `order` (give descending terms for "latest").

    `order` must end in a unique tie-breaker so the result is the same on every run."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def nth_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column], n: int) -> DataFrame:
    """Rows ranked 1..n per key with their rank in `_rank` (partial limits bound hot keys)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)


def position(df: DataFrame, keys: Sequence, order: Sequence[Column], name: str) -> DataFrame:
    """1-based position within each group."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def position_from_latest(df: DataFrame, key: str, ts: str, ties: Sequence[Column], name: str, chunk: str = "month") -> DataFrame:
    """1-based position within each key, latest `ts` first, then by `ties`.

    Each task numbers the rows of one key and chunk of time, behind those of the key's later chunks, so a key of any
    size is spread over tasks. Rows without a key form one group; those without a time come last."""
    rows = df.withColumn("_part", F.struct(F.col(key).alias("key"), F.date_trunc(chunk, ts).alias("chunk")))
    later = Window.partitionBy("_part.key").orderBy(F.col("_part.chunk").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_part", F.coalesce(F.sum("_rows").over(later), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(F.col(ts).desc_nulls_last(), *ties))
    return rows.withColumn("_within", within).join(before, "_part").withColumn(name, F.col("_before") + F.col("_within")).drop("_part", "_before", "_within")


def sort_spec(spec: Sequence[tuple[str, str]]) -> list[Column]:
    """Mixed-direction ordering with explicit NULL placement: ("col", "asc"|"desc"), NULLs
    last either way, so the order is the same in every engine."""
    out = []
    for name, direction in spec:
        c = F.col(name)
        out.append(c.asc_nulls_last() if direction == "asc" else c.desc_nulls_last())
    return out


def global_sort(df: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """A total order over the whole table (range-partitioned, so no single task sorts it all)."""
    return df.orderBy(*sort_spec(spec))
