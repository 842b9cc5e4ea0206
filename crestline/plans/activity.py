"""Product activity measured with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions import times
from crestline.settings import Settings

# HLL sketch size (log2 of buckets): about 0.8% relative error, and exact while small.
SKETCH_LG_K = 14


def daily_active_sketches(events: DataFrame, s: Settings) -> DataFrame:
    """One HLL sketch of active shops per Pacific day; sketches merge into weeks or months."""
    return events.where(F.col("user_id").isNotNull()).groupBy(
        F.to_date(times.to_local(F.col("event_ts"), s.tz)).alias("day_pt")
    ).agg(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sketch"))


def approx_daily_active_shops(events: DataFrame, s: Settings) -> DataFrame:
    """Approximate distinct shops with any product event per Pacific day."""
    return daily_active_sketches(events, s).select(
        "day_pt", F.hll_sketch_estimate("sketch").cast("long").alias("active_shops")
    )
