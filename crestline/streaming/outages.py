"""Workflows whose runs keep failing, found as tasks stream in.

A late task may join, split or end an outage, so the runs are kept in a table. Each batch adds its own
and works out the outages of the workflows that it touched; the newest result of a workflow counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crestline.plans import tasks
from crestline.sources.sinks import replace_partitions
from crestline.streaming.feeds import BATCH_COL, read_feed, run_until_caught_up

RUNS = f"workflow_id string, shop_subdomain string, created_at timestamp_ntz, task_id string, is_failed boolean, {BATCH_COL} long"
OUTAGES = ("workflow_id string, first_task_id string, shop_subdomain string, started_at timestamp_ntz, last_failed_at timestamp_ntz, "
           f"failed_runs long, recovered_at timestamp_ntz, {BATCH_COL} long")


def real_runs(run_tasks: DataFrame) -> DataFrame:
    """Executed workflow runs that are no tests, each once."""
    runs = tasks.workflow_runs(tasks.parsed_tasks(run_tasks)).where("is_executed AND workflow_id IS NOT NULL AND NOT unbillable_reason <=> 'test'")
    return runs.select("workflow_id", "shop_subdomain", "created_at", "task_id", F.coalesce("is_failed", F.lit(False)).alias("is_failed"))


def _series(parts: DataFrame, *keys: str) -> DataFrame:
    """Put neighbouring parts of a key together that all failed, or all didn't."""
    order = Window.partitionBy(*keys).orderBy("first")
    turned = F.when(F.col("is_failed") != F.lag("is_failed").over(order), 1)
    numbered = parts.withColumn("turned", turned).withColumn("series", F.count("turned").over(order))
    return numbered.groupBy(*keys, "series", "is_failed").agg(
        F.min("first").alias("first"), F.max("last_at").alias("last_at"), F.sum("runs").alias("runs")).drop("series")


def find_outages(runs: DataFrame, min_failures: int) -> DataFrame:
    """Unbroken series of at least `min_failures` failed runs of a workflow, and when the next run after them didn't fail.

    Series are put together within days first, so that a workflow with very many runs is spread over tasks."""
    parts = runs.distinct().select(
        "workflow_id", F.to_date("created_at").alias("day"), F.struct("created_at", "task_id", "shop_subdomain").alias("first"),
        F.col("created_at").alias("last_at"), F.lit(1).alias("runs"), "is_failed")
    series = _series(_series(parts, "workflow_id", "day").drop("day"), "workflow_id")
    following = F.lead("first").over(Window.partitionBy("workflow_id").orderBy("first"))
    return series.withColumn("next", following).where(F.col("is_failed") & (F.col("runs") >= min_failures)).select(
        "workflow_id", F.col("first.task_id").alias("first_task_id"), "first.shop_subdomain", F.col("first.created_at").alias("started_at"),
        F.col("last_at").alias("last_failed_at"), F.col("runs").alias("failed_runs"), F.col("next.created_at").alias("recovered_at"))


def workflow_outages(spark: SparkSession, source: str, target: str, checkpoint: str, schema, min_failures: int = 3, max_files=None) -> DataFrame:
    """Bring the outage table up to date with the tasks that arrived, and return it. A stopped run is resumed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(real_runs(batch).withColumn(BATCH_COL, F.lit(batch_id)), f"{target}/runs", BATCH_COL)
        runs = spark.read.schema(RUNS).parquet(f"{target}/runs").where(F.col(BATCH_COL) <= batch_id)
        touched = runs.where(F.col(BATCH_COL) == batch_id).select("workflow_id").distinct()
        found = find_outages(runs.drop(BATCH_COL).join(touched, "workflow_id", "left_semi"), min_failures)
        # A workflow without an outage gets a row too, which replaces those it had before.
        replace_partitions(touched.join(found, "workflow_id", "left").withColumn(BATCH_COL, F.lit(batch_id)), f"{target}/outages", BATCH_COL)

    run_until_caught_up(read_feed(spark, source, schema, max_files), handle, checkpoint)
    return read_outages(spark, target)


def read_outages(spark: SparkSession, target: str) -> DataFrame:
    """The newest outages of each workflow."""
    newest = F.max(BATCH_COL).over(Window.partitionBy("workflow_id"))
    stored = spark.read.schema(OUTAGES).parquet(f"{target}/outages").withColumn("newest", newest)
    return stored.where((F.col(BATCH_COL) == F.col("newest")) & F.col("first_task_id").isNotNull()).select(
        "first_task_id", "workflow_id", "shop_subdomain", "started_at", "last_failed_at", "failed_runs", "recovered_at")
