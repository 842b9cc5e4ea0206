"""Streaming ingestion of product events and run tasks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crestline.functions import times
from crestline.operators.windows import latest_per_key
from crestline.plans import tasks
from crestline.plans.shop_features import is_funnel_event
from crestline.sources import storage
from crestline.sources.sinks import replace_partitions

BATCH_COL, MONTH_COL = "_batch", "_month"


def run_until_caught_up(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop. Progress lives in
    `checkpoint`, so the next run starts where this one ended."""
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def read_feed(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _earlier_batches(spark: SparkSession, target: str, batch_id: int) -> DataFrame | None:
    if not storage.exists(spark, target):
        return None
    return spark.read.parquet(target).where(F.col(BATCH_COL) < batch_id)


# ---------------------------------------------------------------- event ingest

def ingest_events(spark: SparkSession, source: str, target: str, checkpoint: str, schema, max_files=None) -> DataFrame:
    """Deduplicated product events: one row per event_id, the earliest-received copy, action
    lower-cased and trimmed. Events are kept however late they arrive, copies in any order.

    The table is laid out by event month and batch. Copies share their event time, so a batch looks
    only at the stored events of its own months. It adds events that are new or that were received
    before the stored copy; `read_events` leaves replaced copies out."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(F.date_format("event_ts", "yyyy-MM"), F.lit("none"))
        cleaned = batch.withColumn("action", F.lower(F.trim(F.col("action")))).withColumn(MONTH_COL, month)
        firsts = latest_per_key(cleaned, ["event_id"], [F.col("received_at").asc_nulls_last()])
        seen = _earlier_batches(spark, target, batch_id)
        if seen is None:
            added = firsts.withColumn("_replaces", F.lit(False))
        else:
            months = [row[0] for row in cleaned.select(MONTH_COL).distinct().collect()]
            stored = seen.where(F.col(MONTH_COL).isin(months)).groupBy("event_id").agg(
                F.min("received_at").alias("_stored"), F.lit(True).alias("_replaces"))
            earlier = (F.col("received_at") < F.col("_stored")) | (F.col("_stored").isNull() & F.col("received_at").isNotNull())
            added = firsts.join(stored, "event_id", "left").where(F.col("_replaces").isNull() | earlier).drop("_stored")
            added = added.withColumn("_replaces", F.coalesce("_replaces", F.lit(False)))
        # Small months share a task, large ones are spread over several.
        spread = added.withColumn(BATCH_COL, F.lit(batch_id)).hint("rebalance", MONTH_COL)
        replace_partitions(spread, target, MONTH_COL, BATCH_COL)

    run_until_caught_up(read_feed(spark, source, schema, max_files), handle, checkpoint)
    return read_events(spark, target)


def read_events(spark: SparkSession, target: str) -> DataFrame:
    """The current event table: of an event with a replaced copy, only the one received first."""
    stored = spark.read.parquet(target)
    best = stored.where("_replaces").groupBy("event_id").agg(F.min("received_at").alias("_best"))
    current = stored.join(best, "event_id", "left").where("_best IS NULL OR received_at = _best")
    return current.select("event_id", "feed", "user_id", "action", "event_ts", "received_at")


# ---------------------------------------------------------------- funnel state

def funnel_firsts(spark: SparkSession, source: str, target: str, checkpoint: str, schema, max_files=None) -> DataFrame:
    """First time of each funnel action per (user_id, feed, action), kept current as events
    stream in. Spark's state store holds the running minimum; each batch appends the keys
    whose minimum moved, and the current table is the lowest value seen per key."""
    events = read_feed(spark, source, schema, max_files).where(F.col("user_id").isNotNull() & is_funnel_event())
    running = events.groupBy("user_id", "feed", "action").agg(F.min("event_ts").alias("first_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn(BATCH_COL, F.lit(batch_id)), target, BATCH_COL)

    writer = (
        running.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_funnel_firsts(spark, target)


def read_funnel_firsts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).groupBy("user_id", "feed", "action").agg(F.min("first_at").alias("first_at"))


# ---------------------------------------------------------------- daily task usage

STORED_TASKS = f"shop_subdomain string, day date, run_id string, task_id string, is_billable boolean, {MONTH_COL} string, {BATCH_COL} long"
STORED_USAGE = f"shop_subdomain string, day date, billable_runs long, tasks long, {MONTH_COL} string"


def daily_task_usage(spark: SparkSession, source: str, target: str, checkpoint: str, schema, max_files=None) -> DataFrame:
    """Billable runs and tasks per shop and UTC day as tasks stream in. Replayed copies count once.

    The tasks are stored by month. A batch adds its own and counts the months that it touched again, so tasks may
    come or be replayed at any time, and the stream holds no state that grows with the log."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit("none"))
        arrived = tasks.classify_tasks(tasks.parsed_tasks(batch)).select(
            "shop_subdomain", F.to_date("created_at").alias("day"), "run_id", "task_id", "is_billable", month.alias(MONTH_COL))
        spread = arrived.distinct().withColumn(BATCH_COL, F.lit(batch_id)).hint("rebalance", MONTH_COL)
        replace_partitions(spread, f"{target}/tasks", MONTH_COL, BATCH_COL)

        stored = spark.read.schema(STORED_TASKS).parquet(f"{target}/tasks").where(F.col(BATCH_COL) <= batch_id)
        months = [row[0] for row in stored.where(F.col(BATCH_COL) == batch_id).select(MONTH_COL).distinct().collect()]
        single = stored.where(F.col(MONTH_COL).isin(months)).drop(BATCH_COL).distinct()
        runs = single.groupBy(MONTH_COL, "shop_subdomain", "day", "run_id").agg(
            F.count(F.lit(1)).alias("tasks"), F.bool_or("is_billable").alias("billable"))
        usage = runs.groupBy(MONTH_COL, "shop_subdomain", "day").agg(F.count_if("billable").alias("billable_runs"), F.sum("tasks").alias("tasks"))
        replace_partitions(usage.hint("rebalance", MONTH_COL), f"{target}/usage", MONTH_COL)

    run_until_caught_up(read_feed(spark, source, schema, max_files), handle, checkpoint)
    return spark.read.schema(STORED_USAGE).parquet(f"{target}/usage").drop(MONTH_COL)


# ---------------------------------------------------------------- first runs

FIRST_RUNS = "shop_subdomain string, at long, task_id string"


def _first_of_batches(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """The n earliest tasks of each shop in every batch, so that a busy shop sends few rows to its state."""
    for tasks in batches:
        yield tasks.drop_duplicates().sort_values(["at", "task_id"]).groupby("shop_subdomain", dropna=False).head(n)


def _first_of_shop(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, n: int) -> Iterator[pd.DataFrame]:
    """Merge new tasks into the shop's n earliest ones, which are all that the state holds."""
    held = list(zip(*state.get, strict=True)) if state.exists else []
    for tasks in batches:
        held = sorted({*held, *zip(tasks["at"].tolist(), tasks["task_id"], strict=True)})[:n]
    state.update(([at for at, _ in held], [task for _, task in held]))
    yield pd.DataFrame({"shop_subdomain": [key[0]], "runs": [len(held)], "last": [held[-1][0]]})


def nth_run(spark: SparkSession, source: str, target: str, checkpoint: str, schema, n: int, max_files=None) -> DataFrame:
    """Time of each shop's n-th billable task (NULL while fewer) as tasks stream in.

    The state keeps the n earliest tasks of a shop, so it is bounded, and late or replayed tasks
    lead to the same result as a batch run over all of them."""
    billable = tasks.classify_tasks(tasks.parsed_tasks(read_feed(spark, source, schema, max_files))).where("is_billable")
    rows = billable.select("shop_subdomain", F.timestamp_diff("MICROSECOND", times.ntz(dt.date(1970, 1, 1)), F.col("created_at")).alias("at"), "task_id")
    changed = rows.mapInPandas(partial(_first_of_batches, n=n), FIRST_RUNS).groupBy("shop_subdomain").applyInPandasWithState(
        partial(_first_of_shop, n=n), "shop_subdomain string, runs long, last long", "at array<long>, task_id array<string>", "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn(BATCH_COL, F.lit(batch_id)), target, BATCH_COL)

    writer = changed.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_nth_run(spark, target, n)


def read_nth_run(spark: SparkSession, target: str, n: int) -> DataFrame:
    """The latest state of each shop."""
    latest = spark.read.parquet(target).groupBy("shop_subdomain").agg(F.max_by(F.struct("runs", "last"), BATCH_COL).alias("s"))
    reached = F.col("s.runs") >= n
    at = F.timestamp_add("MICROSECOND", F.col("s.last"), times.ntz(dt.date(1970, 1, 1)))
    return latest.select("shop_subdomain", F.when(reached, at).alias("nth_run_at"), reached.alias("is_activated"))
