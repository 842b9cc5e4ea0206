"""Merchant facts and the weekly KPI snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline import settings as S
from crestline.functions import times
from crestline.operators.joins import side_by_side
from crestline.operators.windows import latest_per_key
from crestline.settings import Settings


def is_own_workflow() -> Column:
    """Whether a workflow isn't the report card that the system sets up by itself."""
    return ~F.col("template").eqNullSafe(S.SYSTEM_TEMPLATE)


def shop_activity(
    installs: DataFrame, staff: DataFrame, workflows: DataFrame, usage: DataFrame, nth_run: DataFrame, s: Settings
) -> DataFrame:
    """Per shop with a live install: install dates and status, trailing usage, activation at the
    n-th run and workflow counts. Shops without runs or workflows have NULL there."""
    live = installs.where(F.col("is_deleted") == F.lit(False)).join(staff, "shop_subdomain", "left_anti")
    live = live.where(F.col("created_at") < times.ntz(s.as_of))
    shops = live.groupBy("shop_subdomain").agg(
        F.min("created_at").alias("first_installed_at"), F.max("created_at").alias("latest_installed_at")
    )
    latest = latest_per_key(live, ["shop_subdomain"], [F.col("created_at").desc(), F.col("install_id").desc()]).select(
        "shop_subdomain", F.col("status").alias("install_status")
    )
    wf = workflows.where(F.col("is_deleted") == F.lit(False)).groupBy("shop_subdomain").agg(
        F.count(F.lit(1)).alias("live_workflows"),
        F.count_if(F.col("enabled") == F.lit(True)).alias("enabled_workflows"),
        F.count_if((F.col("enabled") == F.lit(True)) & is_own_workflow()).alias("own_enabled_workflows"),
    )
    activated = nth_run.select("shop_subdomain", F.col("nth_run_at").alias("activated_at"), F.col("is_activated"))
    out = shops.join(latest, "shop_subdomain", "left")
    for f in (usage, activated, wf):
        out = out.join(f, "shop_subdomain", "left")
    return out


def merchant_facts(
    activity: DataFrame,
    charges: DataFrame,
    classified_tasks: DataFrame,
    ltv: DataFrame,
    attribution: DataFrame,
    s: Settings,
) -> DataFrame:
    """The activity of each shop with days to first use, recent usage revenue, LTV and attribution."""
    first_use = classified_tasks.where(F.col("is_billable")).groupBy("shop_subdomain").agg(
        F.min("created_at").alias("first_billable_run_at")
    )
    lo30 = times.ntz(s.as_of - dt.timedelta(days=30))
    usage_rev = charges.where((F.col("created_at") > lo30) & (F.col("created_at") < times.ntz(s.as_of))).groupBy(
        "shop_subdomain"
    ).agg(F.sum("billed_amount").alias("usage_revenue_30d"))
    out = activity
    for f in (
        first_use,
        usage_rev,
        ltv.select("shop_subdomain", "ltv_30d", "ltv_total"),
        attribution.select("shop_subdomain", "source", "campaign", "medium"),
    ):
        out = out.join(f, "shop_subdomain", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "shop_subdomain",
        "install_status",
        "first_installed_at",
        "latest_installed_at",
        F.coalesce("runs_30d", zero).alias("runs_30d"),
        F.coalesce("runs_90d", zero).alias("runs_90d"),
        F.coalesce("runs_total", zero).alias("runs_total"),
        F.coalesce("is_activated", F.lit(False)).alias("is_activated"),
        "activated_at",
        "first_billable_run_at",
        times.day_boundaries(F.col("first_installed_at"), F.col("first_billable_run_at")).alias("days_to_first_use"),
        F.coalesce("live_workflows", zero).alias("live_workflows"),
        F.coalesce("enabled_workflows", zero).alias("enabled_workflows"),
        F.coalesce("usage_revenue_30d", F.lit(0.0)).alias("usage_revenue_30d"),
        F.coalesce("ltv_30d", F.lit(0).cast("decimal(38,2)")).alias("ltv_30d"),
        F.coalesce("ltv_total", F.lit(0).cast("decimal(38,2)")).alias("ltv_total"),
        "source",
        "campaign",
        "medium",
    )


# Number of the layout that snapshots are stored in. Raise it when a column changes its name or meaning, and note the
# old names in KPI_RENAMES under the new number.
KPI_LAYOUT = 1
KPI_RENAMES: dict[int, dict[str, str]] = {}
KPI_COLUMNS = (
    "snapshot_date", "activated_shops", "heavy_usage_shops", "shops_with_enabled_workflow", "paying_customers",
    "active_users", "live_workflows", "churned_users", "churned_customers", "arr",
)


def kpi_snapshot(
    activity: DataFrame,
    ledger_month: DataFrame,
    churn: DataFrame,
    arr: DataFrame,
    s: Settings,
) -> DataFrame:
    """One dated row of nine KPIs.

    Activation, heavy use, enabled workflows and users count shops whose latest install is active;
    live_workflows are the enabled workflows of those shops, less report cards that the system set up. Paying customers are the shops with
    revenue in the last full month. Each KPI is a single-row aggregate; the row is assembled
    without joins by stacking them and folding once."""
    usage = activity.where(F.col("install_status") == F.lit("active")).agg(
        F.count_if(F.col("is_activated")).alias("activated_shops"),
        F.count_if(F.col("runs_30d") >= s.activation_runs).alias("heavy_usage_shops"),
        F.count_if(F.col("enabled_workflows") > 0).alias("shops_with_enabled_workflow"),
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum("own_enabled_workflows"), F.lit(0)).cast("long").alias("live_workflows"),
    )
    customers = ledger_month.agg(F.count_distinct("shop_subdomain").alias("paying_customers"))
    row = side_by_side(usage, customers, churn, arr)
    return row.select(F.lit(s.as_of.date()).alias("snapshot_date"), *KPI_COLUMNS[1:])
