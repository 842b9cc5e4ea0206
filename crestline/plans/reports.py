"""Reports for sales, support and finance, built from the staged tables and marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions import numbers, text, times
from crestline.operators.columns import drop_prefixed, prefixed
from crestline.operators.windows import latest_per_key
from crestline.plans import marts
from crestline.settings import Settings


def billing_plan_usage(staged: DataFrame, s: Settings) -> DataFrame:
    """How much of its plan each shop with an install document has used, its balances and its trial state."""
    billing = F.col("_billing")
    plan = billing["plan"]
    shops = staged.where(F.col("install_id").isNotNull()).withColumn("trial_ends_at", times.epoch_millis_or_iso(plan["trial_ends"]))
    measures = {"plan_used": "used"} | {c: c for c in ("percent_used", "percent_complete", "days_complete", "trial_days")}
    return shops.select(
        "shop_subdomain", plan["id"].alias("plan_id"), billing["plan_type"].alias("plan_type"),
        *(plan[field].try_cast("double").alias(name) for name, field in measures.items()),
        *(numbers.whole_number(plan[c]).alias(c) for c in ("balance_remaining", "balance_used")),
        F.to_date(times.epoch_millis_or_iso(plan["billing_on"])).alias("billing_on"), marts.is_in_trial(s).alias("is_in_trial"))


def shop_account_card(staged: DataFrame, profiles: DataFrame, workflows: DataFrame) -> DataFrame:
    """What sales and support want to know of a shop before they talk to it."""
    latest = latest_per_key(profiles.where("id IS NOT NULL"), ["id"], [F.desc("updatedat"), F.desc("profile_row_id")]).select(
        F.col("id").alias("shop_subdomain"), F.col("support_lastreplyat").isNotNull().alias("contacted"),
        F.col("apps_core_shopify_appstorereviewat").isNotNull().alias("reviewed"))
    pairs = F.array_sort(F.collect_set("source_destination_pair"))
    used = workflows.where(~F.col("is_deleted")).groupBy("shop_subdomain").agg(
        F.max("step_count_with_deleted").alias("steps"), F.when(F.size(pairs) > 0, F.array_join(pairs, ",")).alias("app_pairs"))
    initial = F.col("_analytics.initial")
    return staged.join(latest, "shop_subdomain", "left").join(used, "shop_subdomain", "left").select(
        "shop_subdomain", F.col("_shopify.country").alias("country"), initial["orders_count"].try_cast("long").alias("initial_orders_count"),
        F.col("_analytics.orders")["count"].try_cast("long").alias("orders_count"), initial["shopify_plan_name"].alias("initial_plan_name"),
        F.col("_wizard.builder.step").eqNullSafe("complete").alias("is_wizard_completed"),
        F.coalesce("contacted", F.lit(False)).alias("has_contacted_support"), F.coalesce("reviewed", F.lit(False)).alias("has_reviewed_app"),
        F.coalesce("steps", F.lit(0).cast("long")).alias("max_steps_with_deleted"), "app_pairs")


RUN_COUNTS = ("run_count", "run_success_count", "test_count", "test_success_count", "run_count_30d", "run_success_count_30d", "step_count_30d")


def workflow_run_counts(tasks: DataFrame, s: Settings) -> DataFrame:
    """Per workflow with executed tasks: runs, tests and their successes, and the times of the first run and success."""
    m = F.col("_m")
    fails = m["child_fails"].try_cast("long")
    done = tasks.where(m["is_executed"].try_cast("boolean") & (F.col("created_at") < times.ntz(s.as_of))).select(
        "task_id", m["automation"]["_id"].alias("workflow_id"), F.col("created_at").alias("t"),
        m["trigger"]["step_type"].eqNullSafe("input").alias("attempt"), m["unbillable_reason"].eqNullSafe("test").alias("test"),
        (F.col("status").eqNullSafe("success") & (F.coalesce(fails, F.lit(0)) == 0)).alias("ok")).where("workflow_id IS NOT NULL").distinct()
    run, test, ok = F.col("attempt") & ~F.col("test"), F.col("attempt") & F.col("test"), F.col("ok")
    recent = F.col("t") > times.ntz(s.as_of - dt.timedelta(days=30))
    counted = (run, run & ok, test, test & ok, run & recent, run & ok & recent, recent)
    return done.groupBy("workflow_id").agg(
        *(F.count_if(c).alias(name) for name, c in zip(RUN_COUNTS, counted, strict=True)), F.min(F.when(run, F.col("t"))).alias("first"), F.min(F.when(run & ok, F.col("t"))).alias("first_ok"))


def workflow_run_report(workflows: DataFrame, tasks: DataFrame, s: Settings) -> DataFrame:
    """Runs and tests of every staged workflow, how many succeeded, and how many in the last 30 days."""
    names = RUN_COUNTS
    joined = workflows.select("workflow_id", "shop_subdomain").join(workflow_run_counts(tasks, s), "workflow_id", "left").fillna(0, list(names))
    return joined.select(
        "workflow_id", "shop_subdomain", *names[:2],
        F.when(F.col("run_count") > 0, 100.0 * F.col("run_success_count") / F.col("run_count")).alias("run_success_percent"), *names[2:4],
        times.to_local(F.col("first"), s.tz).alias("first_run_at_pt"), times.to_local(F.col("first_ok"), s.tz).alias("first_successful_run_at_pt"), *names[4:])


def revenue_movements(payouts: DataFrame, s: Settings) -> DataFrame:
    """The monthly revenue bridge: what new, returning, growing, shrinking and lost shops add and take.

    A shop pays in a month when its payouts sum to more than 0. Each paying month looks at the shop's one before and the one
    after, so a month is never compared with months in which the shop paid nothing."""
    end = F.date_trunc("month", times.ntz(s.as_of))
    counted = payouts.where(F.col("amount").isNotNull() & (F.col("charged_at") < end)).select("shop_subdomain", times.month_start(F.col("charged_at")).alias("month"), "amount")
    months = counted.groupBy("shop_subdomain", "month").agg(F.sum("amount").alias("now")).where("now > 0")
    by_shop = Window.partitionBy("shop_subdomain").orderBy("month")
    months = months.select("month", "now", *(f(c).over(by_shop).alias(name) for f, c, name in (
        (F.lag, "month", "last_month"), (F.lag, "now", "before"), (F.lead, "month", "next_month"))))
    following = F.add_months("month", 1)
    steady = F.col("last_month") == F.add_months("month", -1)
    growth = F.col("now") - F.col("before")
    this = {"closing": F.col("now"), "new_revenue": F.when(F.col("last_month").isNull(), F.col("now")), "reactivated": F.when(~steady, F.col("now")),
            "expansion": F.when(steady & (growth > 0), growth), "contraction": F.when(steady & (growth < 0), -growth)}
    later = {"opening": F.col("now"), "churned": F.when(~F.col("next_month").eqNullSafe(following), F.col("now"))}
    moves = months.select("month", *(c.alias(n) for n, c in this.items())).unionByName(
        months.select(following.alias("month"), *(c.alias(n) for n, c in later.items())), allowMissingColumns=True)
    sums = moves.groupBy("month").agg(*(F.sum(c).alias(c) for c in (*this, *later)))
    last = F.add_months(F.to_date(end), -1)
    calendar = counted.agg(F.min("month").alias("first")).where("first IS NOT NULL").select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    order = ("opening", "new_revenue", "reactivated", "expansion", "contraction", "churned", "closing")
    return calendar.join(sums, "month", "left").select("month", *(F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in order))


def install_cohort_retention(shops: DataFrame, events: DataFrame, s: Settings) -> DataFrame:
    """The share of each install month's shops with any product event in every month since."""
    as_of = times.ntz(s.as_of)
    cohorts = shops.where("cohort_month IS NOT NULL").select("shop_subdomain", "cohort_month")
    seen = events.where(F.col("event_ts") < as_of).select(F.col("user_id").alias("shop_subdomain"), times.month_start(times.to_local(F.col("event_ts"), s.tz)).alias("month")).distinct()
    active = cohorts.join(seen, "shop_subdomain").groupBy("cohort_month", "month").agg(F.count("*").alias("active_shops"))
    until = times.month_start(times.to_local(as_of, s.tz))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_shops")).where(F.col("cohort_month") <= until)
    grid = sizes.select("*", F.explode(F.sequence("cohort_month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    found = grid.join(active, ["cohort_month", "month"], "left").withColumn("active_shops", F.coalesce("active_shops", F.lit(0)))
    return found.select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_install"),
                        "cohort_shops", "active_shops", (F.col("active_shops") / F.col("cohort_shops")).alias("retention"))


def first_workflow_pairs(first: DataFrame) -> DataFrame:
    """From trigger to destination of each shop's first workflow: the pairs of apps, keys and names."""
    return first.select("shop_subdomain", "workflow_id", *(F.col(f"first_{x}_pair").alias(f"{x}_pair") for x in ("app", "key", "name")))


def template_performance(workflows: DataFrame, tasks: DataFrame, s: Settings) -> DataFrame:
    """How many shops take up each workflow template, keep it enabled and run it successfully.

    The success rate is over all runs, so busy workflows weigh more. Workflows made without a template have the name ''."""
    runs = workflow_run_counts(tasks, s).select("workflow_id", "run_count", "run_success_count", "first_ok")
    days = times.day_boundaries(F.col("created_at_pt"), times.to_local(F.col("first_ok"), s.tz))
    successful = F.col("run_success_count") > 0
    return workflows.join(runs, "workflow_id", "left").groupBy("template_name").agg(
        F.count(F.lit(1)).alias("workflows_count"), F.countDistinct("shop_subdomain").alias("shops_count"),
        F.count_if(F.col("is_enabled") & ~F.col("is_deleted")).alias("enabled_workflows_count"),
        F.count_if(successful).alias("successful_workflows_count"),
        F.try_divide(100.0 * F.sum("run_success_count"), F.sum("run_count")).alias("run_success_percent"),
        F.avg(F.when(successful, days)).alias("avg_days_to_success"))


def usage_billing_audit(classified: DataFrame, charges: DataFrame, features: DataFrame, s: Settings) -> DataFrame:
    """Billable actions of each shop and UTC month in the task log next to what the shop was billed for.

    Shops and months known to one side only stay, with 0 on the other."""
    month, past = times.month_start(F.col("created_at")).alias("month"), F.col("created_at") < times.ntz(s.as_of)
    done = classified.where(F.col("is_billable") & past).select("task_id", "shop_subdomain", month).distinct()
    run = done.groupBy("shop_subdomain", "month").agg(F.count(F.lit(1)).alias("run_actions"))
    billed = charges.where(past).groupBy("shop_subdomain", month).agg(
        F.sum("billed_count").alias("billed_actions"), F.sum("billed_amount").alias("billed_amount"))
    sums = run.unionByName(billed, allowMissingColumns=True).groupBy("shop_subdomain", "month").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in (("run_actions", "long"), ("billed_actions", "long"), ("billed_amount", "double"))))
    prices = features.select("shop_subdomain", F.col("price_per_action").try_cast("double").alias("price"))
    return sums.join(prices, "shop_subdomain", "left").select(
        "shop_subdomain", "month", "run_actions", "billed_actions", (F.col("billed_actions") - F.col("run_actions")).alias("action_difference"),
        "billed_amount", (F.col("run_actions") * F.col("price")).alias("expected_amount"))


#: Columns for cohort analysis, of no use to those who talk to a shop.
ANALYSIS_PREFIXES = ("account_cohort_", "account_latest_", "account_first_installed_at_utc")


def crm_accounts(shops: DataFrame, details: dict[str, DataFrame], link: str) -> DataFrame:
    """One wide row per shop for a CRM, with a link to the shop.

    Each column is named for the table it comes from (`details` maps a prefix to a table with one row per shop), so a
    column that a table gains reaches the CRM without a change here. `link` has one `{}` for the shop's subdomain."""
    wide = shops.select("shop_subdomain", text.deep_link(link, F.col("shop_subdomain")).alias("shop_link"))
    for prefix, table in {"account": shops, **details}.items():
        # Prefixing leaves the shop out, so it goes along under another name.
        part, key = prefixed(table.withColumn("of_shop", F.col("shop_subdomain")), prefix), f"{prefix}_of_shop"
        wide = wide.join(part, F.col("shop_subdomain") == F.col(key), "left").drop(key)
    return drop_prefixed(wide, ANALYSIS_PREFIXES)
