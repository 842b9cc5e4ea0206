"""Consecutive row ids in a global order, without funnelling rows through one task.

Rows are range-partitioned and sorted, then written to a table so the
per-partition counts and the rows they number come from the same materialised data.
Each partition's offset is the sum of the counts before it (one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.sources.storage import saved

_LOW_BITS = (1 << 33) - 1


def with_row_id(
    df: DataFrame, order: Sequence[Column], name: str = "row_id", partitions: int | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Add `name` = 1..N following `order`; ties get consecutive ids in any order.

    Columns in `drop` only take part in the order and are not written. The partition count follows
    the input's, which grows with its size, but is at least the session's shuffle partitions."""
    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = saved(ranged.withColumn("_mid", F.monotonically_increasing_id()).drop(*drop), "row-ids")
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_p", "_off")
    # One row per partition, so the offsets table is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_p"))
    return numbered.withColumn(
        name, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("long")
    ).drop("_mid", "_p", "_off")
