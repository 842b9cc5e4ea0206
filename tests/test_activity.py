"""The sketch-based daily active count stays within 5% of the exact count, and is exact
while small."""

from pyspark.sql import functions as F

from crestline import jobs
from crestline.functions import times


def test_daily_active_shops_accuracy(spark, sf001):
    approx = {r["day_pt"]: r["active_shops"] for r in jobs.approx_daily_active_shops(spark, sf001).collect()}
    events = spark.read.parquet(f"{sf001}/product_events.parquet").where(F.col("user_id").isNotNull())
    exact = {
        r[0]: r[1]
        for r in events.groupBy(F.to_date(times.to_local(F.col("event_ts"), "America/Los_Angeles")))
        .agg(F.count_distinct("user_id"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n
