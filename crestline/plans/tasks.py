"""Task-log analytics: billable runs, workflow runs, usage windows and flattened metadata.

The task log is the largest table and one shop may hold a third of it. Every per-shop
result is computed with partial aggregation or a top-n window limit, so a hot shop never
has to fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.functions import documents as J
from crestline.functions import times
from crestline.operators.rowid import with_row_id
from crestline.operators.windows import nth_per_key
from crestline.settings import Settings
from crestline.sources import sinks

NOT_BILLABLE_STATUSES = ("ready", "skip")


def parsed_tasks(run_tasks: DataFrame) -> DataFrame:
    """Rows of the task log with their metadata parsed once.

    Replayed copies are equal. A model that counts tasks picks its columns and drops the repeats then, so that only these
    columns are shuffled; those that count different runs need not drop any."""
    m = J.parse_strict("metadata", J.TASK_METADATA)
    return run_tasks.select("task_id", "shop_subdomain", "status", "created_at", m.alias("_m"))


def _first_parent(m: str = "_m"):
    return F.try_element_at(F.col(f"{m}.parents"), F.lit(1))["task_id"]


def classify_tasks(tasks: DataFrame) -> DataFrame:
    """Billable flag and run id of each row of the task log, plus the workflow it ran for."""
    billable = (
        (F.col("_m.trigger.step_type") == F.lit("input"))
        & F.col("_m.unbillable_reason").isNull()
        & F.col("status").isNotNull()
        & ~F.col("status").isin(*NOT_BILLABLE_STATUSES)
    )
    return tasks.select(
        "task_id",
        "shop_subdomain",
        "created_at",
        F.coalesce(billable, F.lit(False)).alias("is_billable"),
        F.coalesce(_first_parent(), F.col("task_id")).alias("run_id"),
        F.col("_m.automation._id").alias("workflow_id"),
        "status",
    )


def billable_tasks(classified: DataFrame) -> DataFrame:
    """Each task once."""
    return classified.select("task_id", "shop_subdomain", "created_at", "is_billable", "run_id").distinct()


def workflow_runs(tasks: DataFrame) -> DataFrame:
    """Input-triggered tasks as workflow runs."""
    child_fails = F.col("_m.child_fails").try_cast("long")
    return tasks.where(F.col("_m.trigger.step_type") == F.lit("input")).select(
        "task_id",
        "shop_subdomain",
        F.col("_m.automation._id").alias("workflow_id"),
        "created_at",
        F.col("_m.is_executed").try_cast("boolean").alias("is_executed"),
        F.col("_m.unbillable_reason").alias("unbillable_reason"),
        child_fails.alias("child_fails"),
        (F.coalesce(F.col("status") == F.lit("fail"), F.lit(False)) | F.coalesce(child_fails > 0, F.lit(False))).alias(
            "is_failed"
        ),
    ).distinct()


TASK_METADATA_FIELDS = (
    ("step_type", "_m.trigger.step_type"),
    ("unbillable_reason", "_m.unbillable_reason"),
    ("workflow_id", "_m.automation._id"),
    ("child_fails", "_m.child_fails"),
    ("is_executed", "_m.is_executed"),
    ("attempt", "_m.attempt"),
)


def task_metadata(run_tasks: DataFrame) -> DataFrame:
    """Every task-log row (repeats kept) with metadata paths as text and a consecutive row id
    in (created_at, task_id, metadata) order."""
    parsed = run_tasks.withColumn("_m", J.parse_strict("metadata", J.TASK_METADATA))
    flat = parsed.select(
        "task_id",
        "shop_subdomain",
        "status",
        "created_at",
        "metadata",
        F.col("_m.trigger.step_type").alias("step_type"),
        F.col("_m.unbillable_reason").alias("unbillable_reason"),
        _first_parent().alias("parent_task_id"),
        F.col("_m.automation._id").alias("workflow_id"),
        F.col("_m.child_fails").alias("child_fails"),
        F.col("_m.is_executed").alias("is_executed"),
        F.col("_m.attempt").alias("attempt"),
    )
    numbered = with_row_id(
        flat,
        [F.col("created_at").asc_nulls_first(), F.col("task_id").asc_nulls_first(), F.col("metadata").asc_nulls_first()],
        drop=["metadata"],
    )
    return numbered.select(
        "row_id", "task_id", "shop_subdomain", "status", "created_at", "step_type", "unbillable_reason",
        "parent_task_id", "workflow_id", "child_fails", "is_executed", "attempt",
    )


def nth_billable_run(classified: DataFrame, n: int) -> DataFrame:
    """Time of each shop's n-th billable task (NULL while fewer), and whether it got there."""
    billable = classified.where(F.col("is_billable")).select("shop_subdomain", "created_at", "task_id").distinct()
    # The rank filter lets Spark keep only the first n rows per shop in each map task.
    first_n = nth_per_key(billable, ["shop_subdomain"], [F.col("created_at").asc(), F.col("task_id").asc()], n)
    per_shop = first_n.groupBy("shop_subdomain").agg(
        F.count(F.lit(1)).alias("_seen"), F.max("created_at").alias("_last")
    )
    reached = F.col("_seen") >= n
    return per_shop.select(
        "shop_subdomain",
        F.when(reached, F.col("_last")).alias("nth_run_at"),
        reached.alias("is_activated"),
    )


def shop_trailing_usage(classified: DataFrame, s: Settings) -> DataFrame:
    """Distinct billable runs per shop in the last 30 and 90 days (lower bound strict) and ever."""
    as_of = times.ntz(s.as_of)
    billable = classified.where(F.col("is_billable") & (F.col("created_at") < as_of))
    return _window_counts(billable, F.col("created_at"), s)


def _window_counts(tasks: DataFrame, last: Column, s: Settings) -> DataFrame:
    # Each run once, with its latest task time: a run is in a window if any of its tasks is.
    runs = tasks.groupBy("shop_subdomain", "run_id").agg(F.max(last).alias("_t"))
    lo30 = times.ntz(s.as_of - dt.timedelta(days=30))
    lo90 = times.ntz(s.as_of - dt.timedelta(days=90))
    return runs.groupBy("shop_subdomain").agg(
        F.count_if(F.col("_t") > lo30).alias("runs_30d"),
        F.count_if(F.col("_t") > lo90).alias("runs_90d"),
        F.count(F.lit(1)).alias("runs_total"),
    )


def record_runs(run_tasks: DataFrame, path: str, day: dt.date | None = None) -> None:
    """Note the billable runs of one UTC day (default: of all days) with their latest task time in `path`.

    Only that day of the task log is read, and its earlier record is replaced, so a day whose tasks came late can
    be recorded again."""
    if day is not None:
        begin = times.ntz(day)
        run_tasks = run_tasks.where((F.col("created_at") >= begin) & (F.col("created_at") < times.ntz(day + dt.timedelta(days=1))))
    billable = classify_tasks(parsed_tasks(run_tasks)).where("is_billable")
    runs = billable.groupBy(F.to_date("created_at").alias("day"), "shop_subdomain", "run_id").agg(F.max("created_at").alias("last_at"))
    if day is None:
        sinks.replace_partitions(runs.hint("rebalance", "day"), path, "day")
    else:
        sinks.overwrite(runs.drop("day"), f"{path}/day={day.isoformat()}")


def recorded_usage(spark: SparkSession, path: str, s: Settings) -> DataFrame:
    """What `shop_trailing_usage` gives for a run at midnight, from recorded days instead of the task log."""
    runs = spark.read.schema("shop_subdomain string, run_id string, last_at timestamp_ntz, day date").parquet(path)
    return _window_counts(runs.where(F.col("day") < F.lit(s.as_of.date())), F.col("last_at"), s)


def workflow_run_facts(workflows: DataFrame, steps: DataFrame, classified: DataFrame) -> DataFrame:
    """Per live workflow: live step count, end apps by weight, billable and successful runs."""
    live_wf = workflows.where(F.col("is_deleted") == F.lit(False)).select("workflow_id", "shop_subdomain")
    live_steps = steps.where(F.col("is_deleted") == F.lit(False))
    weighted = F.when(F.col("weight").isNotNull(), F.struct("weight", "step_id"))
    step_facts = live_steps.groupBy("workflow_id").agg(
        F.count(F.lit(1)).alias("step_count"),
        F.min_by("app", weighted).alias("first_app"),
        F.max_by("app", weighted).alias("last_app"),
    )
    billable = classified.where(F.col("is_billable") & F.col("workflow_id").isNotNull())
    runs = billable.groupBy("workflow_id", "run_id").agg(
        F.bool_or(F.col("status") == F.lit("success")).alias("_ok"), F.min("created_at").alias("_t")
    )
    run_facts = runs.groupBy("workflow_id").agg(
        F.count(F.lit(1)).alias("billable_runs"),
        F.count_if(F.col("_ok")).alias("successful_runs"),
        F.min("_t").alias("first_run_at"),
    )
    zero = F.lit(0).cast("long")
    j = live_wf.join(step_facts, "workflow_id", "left").join(run_facts, "workflow_id", "left")
    return j.select(
        "workflow_id",
        "shop_subdomain",
        F.coalesce(F.col("step_count"), zero).alias("step_count"),
        "first_app",
        "last_app",
        F.coalesce(F.col("billable_runs"), zero).alias("billable_runs"),
        F.coalesce(F.col("successful_runs"), zero).alias("successful_runs"),
        "first_run_at",
    )
