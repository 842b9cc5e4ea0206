"""The KPI snapshots of all past weeks at once.

Each install, run, charge and uninstall counts in a range of weeks, so every table is read once and grouped by
week, however long the history is. A snapshot is taken at midnight before its Sunday and knows nothing later;
only the status of an install and the flags of a workflow are today's, as the tables keep no older ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline import settings as S
from crestline.plans import facts, revenue
from crestline.plans.workspace import Workspace
from crestline.sources import seeds


def _next(t: Column) -> Column:
    """The first Sunday whose midnight lies behind t."""
    return F.next_day(F.to_date(t), "Sun")


def _weeks(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAY")))).alias("week")


def _latest(installs: DataFrame, first: Column, last: Column) -> DataFrame:
    """Installs with the weeks (`_from` to `_to`) in which they are their shop's latest."""
    order = Window.partitionBy("shop_subdomain").orderBy("created_at", "install_id")
    later = F.date_sub(_next(F.lead("created_at").over(order)), 7)
    found = installs.where(F.col("created_at").isNotNull()).withColumn("_to", F.least(F.coalesce(later, last), last))
    return found.withColumn("_from", F.greatest(_next(F.col("created_at")), first)).where("_from <= _to")


def _usage(ws: Workspace, first: Column, last: Column) -> DataFrame:
    live = ws.raw("shop_installs").where(~F.col("is_deleted")).join(ws.staff, "shop_subdomain", "left_anti")
    active = _latest(live, first, last).where("status = 'active'").select("shop_subdomain", _weeks(F.col("_from"), F.col("_to")))
    month = F.expr("INTERVAL '29 23:59:59.999999' DAY TO SECOND")
    t = F.col("created_at")
    runs = ws.classified_tasks.where("is_billable").select(
        "shop_subdomain", "run_id", _weeks(F.greatest(_next(t), first), F.least(F.date_sub(_next(t + month), 7), last)))
    runs = runs.distinct().groupBy("shop_subdomain", "week").agg(F.count("*").alias("runs_30d"))
    workflows = ws.raw("workflows").where("NOT is_deleted AND enabled").groupBy(
        "shop_subdomain", F.greatest(_next(t), first).alias("_from")).agg(F.count_if(facts.is_own_workflow()).alias("_own"))
    workflows = workflows.select("shop_subdomain", "_own", _weeks(F.col("_from"), last)).groupBy("shop_subdomain", "week").agg(F.sum("_own").alias("enabled"))
    reached = ws.nth_billable_run.select("shop_subdomain", "nth_run_at")
    found = active.join(runs, ["shop_subdomain", "week"], "left").join(workflows, ["shop_subdomain", "week"], "left").join(reached, "shop_subdomain", "left")
    return found.groupBy("week").agg(
        F.count_if(F.col("nth_run_at") < F.col("week").cast("timestamp_ntz")).alias("activated_shops"),
        F.count_if(F.col("runs_30d") >= ws.settings.activation_runs).alias("heavy_usage_shops"),
        F.count("enabled").alias("shops_with_enabled_workflow"),
        F.count("*").alias("active_users"),
        F.coalesce(F.sum("enabled"), F.lit(0)).alias("live_workflows"),
    )


def _money(ws: Workspace, first: Column, last: Column) -> DataFrame:
    """Customers of the last full month and the run rate of the last 30 days, from the ledger's rules.

    Days without usage all earn the plan's price, so they are counted; only days with usage are rows."""
    week, day = F.col("week"), F.col("dt")
    month = F.trunc(F.add_months(week, -1), "month")
    spans = F.explode(F.array(
        F.struct(F.lit(True).alias("monthly"), month.alias("lo"), F.last_day(month).alias("hi")),
        F.struct(F.lit(False).alias("monthly"), F.date_sub(week, 30).alias("lo"), F.date_sub(week, 1).alias("hi")))).alias("span")

    plans = revenue.paying_plans(_latest(ws.raw("shop_installs"), first, last), "_from", "_to").where("daily_plan_revenue IS NOT NULL")
    plans = plans.select("*", _weeks(F.col("_from"), F.col("_to"))).select("*", spans).select(
        "shop_subdomain", "week", "span.monthly", F.col("daily_plan_revenue").alias("plan"), "span.hi",
        F.greatest("span.lo", F.date_add(F.to_date("_trial_ends"), 1)).alias("lo")).where("lo <= hi")

    used = ws.raw("usage_charges").groupBy("shop_subdomain", F.to_date("created_at").alias("dt")).agg(F.coalesce(F.sum("billed_amount"), F.lit(0.0)).alias("used"))
    end = F.last_day(day)
    monthly = used.select("*", F.lit(True).alias("monthly"), _weeks(F.greatest(_next(end), first), F.least(F.date_sub(_next(F.last_day(F.date_add(end, 1))), 7), last)))
    trailing = used.select("*", F.lit(False).alias("monthly"), _weeks(F.greatest(_next(day), first), F.least(F.date_sub(_next(F.date_add(day, 30)), 7), last)))
    total = F.col("plan") + F.col("used")
    days = plans.join(monthly.unionByName(trailing), ["shop_subdomain", "week", "monthly"]).where("dt BETWEEN lo AND hi").groupBy(
        "shop_subdomain", "week", "monthly").agg(F.count("*").alias("n"), F.sum(F.when(total > 0, total)).alias("earned"))
    rest = (F.datediff("hi", "lo") + 1 - F.coalesce("n", F.lit(0))) * F.greatest("plan", F.lit(0.0))
    earned = plans.join(days, ["shop_subdomain", "week", "monthly"], "left").select(
        "shop_subdomain", "week", "monthly", (rest + F.coalesce("earned", F.lit(0.0))).alias("amount")).where("amount > 0")

    contracts = seeds.contracts(ws.raw("special_accounts")).select("*", _weeks(first, last)).select("*", spans)
    covered = F.datediff(F.least("span.hi", "last_dt"), F.greatest("span.lo", "first_dt")) + 1
    contracts = contracts.where(F.col("first_dt").isNotNull() & (covered > 0)).select(
        "shop_subdomain", "week", "span.monthly", (F.col("daily_plan_revenue").cast("double") * covered).alias("amount"))
    return earned.unionByName(contracts).groupBy("week").agg(
        F.count_distinct(F.when(F.col("monthly"), F.col("shop_subdomain"))).alias("paying_customers"),
        F.round(S.ARR_FACTOR * F.sum(F.when(~F.col("monthly"), F.col("amount"))), 2).alias("arr"))


def kpi_snapshots(ws: Workspace, first: dt.date, last: dt.date) -> DataFrame:
    """One KPI row for each Sunday from the first to the last, as `kpi_snapshot` gives it for a run on that day."""
    lo, hi = F.lit(first), F.lit(last)
    churn = revenue.churned_installs(ws.install_spans.where(F.col("uninstalled_at").isNotNull()), ws.raw("shop_installs")).groupBy(
        _next(F.col("uninstalled_at")).alias("week")).agg(*revenue.churn_columns())
    found = ws.spark.range(1).select(_weeks(lo, hi))
    for kpis in (_usage(ws, lo, hi), _money(ws, lo, hi), churn):
        found = found.join(kpis, "week", "left")
    return found.withColumnRenamed("week", "snapshot_date").fillna(0).select(*facts.KPI_COLUMNS)


def all_snapshots(ws: Workspace) -> DataFrame:
    """The KPI rows of all Sundays from the first install to the run."""
    run = ws.settings.as_of.date()
    last = run - dt.timedelta(days=run.isoweekday() % 7 or 7)
    begin = ws.raw("shop_installs").agg(F.min("created_at")).first()[0]
    first = begin.date() + dt.timedelta(days=7 - begin.isoweekday() % 7) if begin else last
    return kpi_snapshots(ws, first, last)
