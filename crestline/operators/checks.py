"""Data tests as DataFrames: each returns violating rows or one metric row per test.

Checks on one table are folded into a single aggregate where possible, so a suite of
tests costs one scan per table rather than one per test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.operators.joins import side_by_side


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows, total_rows) for each column, zeros included."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    return _null_rows(agg, table, columns)


def _null_rows(agg: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    entries = ", ".join(f"'{c}', `_n{i}`, `_total`" for i, c in enumerate(columns))
    return agg.select(F.expr(f"stack({len(columns)}, {entries}) as (column_name, null_rows, total_rows)")).select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("long"), F.col("total_rows").cast("long")
    )


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, occurrences) for non-NULL key values seen more than once."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
    )


def distinct_booleans(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, distinct_values, passed): a flag passes when both values occur."""
    agg = df.agg(
        *[F.count_if(F.col(c) == F.lit(True)).alias(f"_t{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(c) == F.lit(False)).alias(f"_f{i}") for i, c in enumerate(columns)],
    )
    entries = ", ".join(
        f"'{c}', cast((`_t{i}` > 0) as bigint) + cast((`_f{i}` > 0) as bigint)" for i, c in enumerate(columns)
    )
    stacked = agg.select(F.expr(f"stack({len(columns)}, {entries}) as (column_name, distinct_values)"))
    return stacked.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("distinct_values").cast("long"),
        (F.col("distinct_values") == 2).alias("passed"),
    )


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row carries."""
    parents = parent.select(F.col(parent_key).alias(key))
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti")


def orphan_percent(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(children, orphans, orphan_percent, passed): the share of non-NULL child keys with no
    parent, rounded to a whole percent; under 0.5% rounds to 0 and passes."""
    parents = parent.select(F.col(parent_key).alias(key)).distinct().withColumn("_has_parent", F.lit(True))
    kids = child.where(F.col(key).isNotNull()).select(key)
    j = kids.join(parents, key, "left")
    agg = j.agg(
        F.count(F.lit(1)).alias("children"),
        F.count_if(F.col("_has_parent").isNull()).alias("orphans"),
    )
    pct = F.when(F.col("children") > 0, F.round(F.lit(100.0) * F.col("orphans") / F.col("children"))).cast("long")
    return agg.select("children", "orphans", pct.alias("orphan_percent"), (pct == 0).alias("passed"))


def row_count_between(df: DataFrame, minimum: int | None = None, maximum: int | None = None) -> DataFrame:
    n = F.count(F.lit(1))
    ok = F.lit(True)
    if minimum is not None:
        ok = ok & (n >= minimum)
    if maximum is not None:
        ok = ok & (n <= maximum)
    return df.agg(n.alias("row_count"), ok.alias("passed"))


def not_null_share(col: str) -> Column:
    """Aggregate: share of rows where `col` is not NULL (NULL for an empty table)."""
    total = F.count(F.lit(1))
    return F.when(total > 0, F.count(col) / total)


def accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def accepted_range(df: DataFrame, col: str, minimum=None, maximum=None) -> DataFrame:
    bad = F.lit(False)
    if minimum is not None:
        bad = bad | (F.col(col) < minimum)
    if maximum is not None:
        bad = bad | (F.col(col) > maximum)
    return df.where(bad)


def equal_rowcount(df: DataFrame, other: DataFrame) -> DataFrame:
    """(rows, other_rows, passed): both counts in one row."""
    a = df.agg(F.count(F.lit(1)).alias("rows"))
    b = other.agg(F.count(F.lit(1)).alias("other_rows"))
    both = side_by_side(a, b)
    return both.select("rows", "other_rows", (F.col("rows") == F.col("other_rows")).alias("passed"))
