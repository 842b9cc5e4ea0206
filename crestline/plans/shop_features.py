"""Per-shop features: one row per shop each, joined into the shop mart on `shop_subdomain`.

Every feature aggregates to the shop before it joins, so joins never fan out, and the
small lookup tables (rates, funnel steps) are broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crestline import settings as S
from crestline.functions import documents as J
from crestline.functions import numbers, times
from crestline.operators.chains import distinct_list
from crestline.operators.windows import latest_per_key
from crestline.settings import Settings
from crestline.sources import seeds


def _per_shop(shops: DataFrame, feature: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Left-join a per-shop feature to every staged shop, filling defaults for absent shops."""
    out = shops.select("shop_subdomain").join(feature, "shop_subdomain", "left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), value))
    return out


def shop_install_dates(install_dates: DataFrame) -> DataFrame:
    return install_dates.select(
        "shop_subdomain", "first_installed_at_utc", "latest_installed_at_utc", "first_installed_at_pt",
        "cohort_week", "cohort_month",
    )


def _is_iso_date(value: Column) -> Column:
    return value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def launch_dates(meta: DataFrame) -> DataFrame:
    """(shop, launch_session_date) for shops with merged meta attributes."""
    dates = F.transform(
        F.filter("meta", lambda e: (e["name"] == F.lit("launchsessiondate")) & _is_iso_date(e["value"])),
        lambda e: e["value"].try_cast("date"),
    )
    return meta.select("shop_subdomain", F.array_max(dates).alias("launch_session_date"))


def launch_sessions(shops: DataFrame, meta: DataFrame) -> DataFrame:
    """Latest parseable `launchsessiondate` among a shop's merged meta attributes."""
    out = _per_shop(shops, launch_dates(meta))
    return out.select(
        "shop_subdomain", "launch_session_date", F.col("launch_session_date").isNotNull().alias("has_launch_session")
    )


def latest_profile_per_shop(profiles: DataFrame, s: Settings) -> DataFrame:
    """The newest profile version of each shop id updated before the run."""
    current = profiles.where(F.col("updatedat") < times.ntz(s.as_of))
    return latest_per_key(current, ["id"], [F.col("updatedat").desc(), F.col("profile_row_id").desc()])


def activation_times(profiles: DataFrame, s: Settings) -> DataFrame:
    """(shop, activation_date_pt, activated_at_pt) from each shop's latest profile version."""
    return latest_profile_per_shop(profiles, s).select(
        F.col("id").alias("shop_subdomain"),
        F.to_date(F.col("apps_core_meta_activatedat_value")).alias("activation_date_pt"),
        F.col("apps_core_meta_activatedat_value").alias("activated_at_pt"),
    )


def activation_columns() -> list[Column]:
    """Activation flag and day counts over activation_date_pt, first_installed_on_pt and
    launch_session_date; both counts may be negative."""
    return [
        F.col("activation_date_pt").isNotNull().alias("is_activated"),
        F.col("activation_date_pt"),
        F.datediff("activation_date_pt", "first_installed_on_pt").cast("long").alias("days_to_activation"),
        F.datediff("activation_date_pt", "launch_session_date").cast("long").alias("days_from_launch_session"),
    ]


def shop_activation(shops: DataFrame, profiles: DataFrame, launches: DataFrame, s: Settings) -> DataFrame:
    """Activation date from the shop's latest profile; days from first install and launch session."""
    base = shops.select("shop_subdomain", "first_installed_on_pt").join(
        activation_times(profiles, s), "shop_subdomain", "left"
    ).join(launches.select("shop_subdomain", "launch_session_date"), "shop_subdomain", "left")
    return base.select("shop_subdomain", *activation_columns(), "activated_at_pt")


def entitlement_summary(entitlements: DataFrame) -> DataFrame:
    """(shop, price_per_action, has_csm_support) for shops with entitlement elements."""
    return entitlements.groupBy("shop_subdomain").agg(
        F.max(F.when(F.col("attribute_name") == "price_per_action", F.col("attribute_value"))).alias(
            "price_per_action"
        ),
        F.bool_or((F.col("attribute_name") == "support") & (F.col("attribute_value") == "csm")).alias(
            "has_csm_support"
        ),
    )


def entitlement_features(shops: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Price per action (largest text when repeated) and CSM support, one row per shop."""
    per_shop = entitlement_summary(entitlements)
    return _per_shop(shops, per_shop, {"has_csm_support": F.lit(False)}).select(
        "shop_subdomain", "price_per_action", "has_csm_support"
    )


def gmv_in_usd(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Current and initial GMV in USD by the staged currency's latest rate (exact code match)."""
    return with_rate(staged, rates).select("shop_subdomain", "currency", *gmv_columns())


def with_rate(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the USD rate of each shop's currency. The rate table has one row per currency
    code, so it is bounded whatever the data size and broadcasts."""
    r = F.broadcast(rates.select(F.col("currency").alias("_currency"), F.col("rate").alias("_rate")))
    return staged.join(r, staged["currency"] == r["_currency"], "left").drop("_currency")


def gmv_columns() -> list[Column]:
    """GMV in USD from the staged analytics document and the attached `_rate`."""
    a = F.col("_analytics")
    return [
        (a["orders"]["gmv"].try_cast("double") * F.col("_rate")).alias("gmv_usd"),
        (a["initial"]["orders_gmv"].try_cast("double") * F.col("_rate")).alias("initial_gmv_usd"),
        F.col("_rate").isNull().alias("currency_not_supported"),
    ]


def cohort_means(base: DataFrame) -> DataFrame:
    """(cohort_month, _cohort_mean, _all_mean) from rows with gmv_usd, initial_gmv_usd and
    cohort_month. One row per install month: the overall mean is folded from the monthly
    sums, so both means come from one small table that broadcasts back."""
    monthly = base.groupBy("cohort_month").agg(
        F.sum("gmv_usd").alias("_s"),
        F.count("gmv_usd").alias("_n"),
        F.avg("initial_gmv_usd").alias("_cohort_mean"),
    )
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return monthly.select(
        F.col("cohort_month").alias("_cm"),
        "_cohort_mean",
        (F.sum("_s").over(everything) / F.sum("_n").over(everything)).alias("_all_mean"),
    )


def with_cohort_means(base: DataFrame) -> DataFrame:
    means = F.broadcast(cohort_means(base))
    return base.join(means, base["cohort_month"].eqNullSafe(means["_cm"]), "left")


def benchmark_columns() -> list[Column]:
    def vs(value: str, mean: str) -> Column:
        return F.when(F.col(mean) != 0, F.col(value) / F.col(mean) - 1)

    return [
        vs("gmv_usd", "_all_mean").alias("gmv_vs_all"),
        vs("initial_gmv_usd", "_cohort_mean").alias("initial_gmv_vs_cohort"),
    ]


def gmv_cohort_benchmark(shops: DataFrame, gmv: DataFrame) -> DataFrame:
    """GMV against the mean of all shops; initial GMV against the mean of the install month."""
    base = gmv.join(shops.select("shop_subdomain", "cohort_month"), "shop_subdomain")
    return with_cohort_means(base).select("shop_subdomain", *benchmark_columns())


def gmv_tier() -> Column:
    return numbers.first_bound_above(F.col("gmv_usd"), S.GMV_TIER_BOUNDS).alias("gmv_tier")


def gmv_value_tiers(gmv: DataFrame) -> DataFrame:
    return gmv.select("shop_subdomain", "gmv_usd", gmv_tier())


def age_columns() -> list[Column]:
    """Store age at first install (day boundaries from the store's creation) and its label."""
    created = times.parse_iso_utc(F.col("_shopify.created_at"))
    age = times.day_boundaries(created, F.col("first_installed_at_utc"))
    return [age.alias("age_days"), numbers.labelled_bucket(age, S.AGE_BUCKETS, S.AGE_BUCKET_ELSE).alias("age_bucket")]


def shop_age_buckets(staged: DataFrame) -> DataFrame:
    """Age of the store at first install, in day boundaries, and its label."""
    return staged.select("shop_subdomain", *age_columns())


def _live_multi_step(workflows_mart: DataFrame) -> DataFrame:
    return workflows_mart.where((F.col("is_deleted") == F.lit(False)) & (F.col("step_count") > 1))


def workflow_summary(workflows_mart: DataFrame) -> DataFrame:
    """Per shop, one pass over its live workflows: counts over the multi-step ones, pro-app
    and power-user use, and the largest step count of any live workflow."""
    live = workflows_mart.where(F.col("is_deleted") == F.lit(False))
    multi = F.col("step_count") > 1
    return live.groupBy("shop_subdomain").agg(
        F.count_if(multi).alias("workflows_count"),
        F.count_if(multi & (F.col("is_enabled") == F.lit(True))).alias("enabled_workflows_count"),
        F.count_distinct(F.when(multi & (F.col("template_name") != ""), F.col("template_name"))).alias(
            "templates_count"
        ),
        F.bool_or(F.when(multi, F.col("has_pro_app"))).alias("is_using_pro_apps"),
        F.bool_or(F.when(multi, F.col("is_puc"))).alias("is_puc"),
        F.max("step_count").alias("max_steps"),
        F.max("step_count_with_deleted").alias("max_steps_with_deleted"),
        F.nullif(F.array_join(F.array_sort(F.collect_set("source_destination_pair")), ","), F.lit("")).alias(
            "source_destination_pairs"
        ),
    )


USAGE_DEFAULTS = {
    "workflows_count": 0,
    "enabled_workflows_count": 0,
    "templates_count": 0,
    "is_using_pro_apps": False,
    "is_puc": False,
    "max_steps": 0,
    "max_steps_with_deleted": 0,
}


def default_values(values: dict) -> dict[str, Column]:
    out = {}
    for k, v in values.items():
        out[k] = F.lit(v).cast("long") if isinstance(v, int) and not isinstance(v, bool) else F.lit(v)
    return out


def shop_workflow_usage(shops: DataFrame, workflows_mart: DataFrame) -> DataFrame:
    """Counts over live workflows with more than one step, one row per staged shop."""
    out = _per_shop(shops, workflow_summary(workflows_mart), default_values(USAGE_DEFAULTS))
    return out.select(
        "shop_subdomain", "workflows_count", "enabled_workflows_count", "templates_count", "is_using_pro_apps", "is_puc"
    )


def virtual_plan_columns() -> list[Column]:
    """Plan tier from `max_steps` (up to 2, 3 to 4, more) and `is_using_pro_apps`."""
    step_q = F.when(F.col("max_steps") <= 2, 1).when(F.col("max_steps") <= 4, 2).otherwise(3)
    pro_q = F.when(F.col("is_using_pro_apps"), 2).otherwise(1)
    return [
        step_q.cast("int").alias("step_qualifier"),
        pro_q.cast("int").alias("pro_qualifier"),
        F.greatest(step_q, pro_q).cast("int").alias("virtual_plan"),
    ]


def adoption_summary(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Distinct apps (and pro apps) over all steps, deleted ones too, of enabled live workflows.

    `steps` are named steps; each takes its shop from the enabled workflow it belongs to."""
    enabled = workflows.where((F.col("is_enabled") == F.lit(True)) & (F.col("is_deleted") == F.lit(False)))
    used = steps.join(enabled.select("workflow_id", "shop_subdomain"), "workflow_id").select(
        "shop_subdomain", "integration_app", "is_pro_app"
    )
    # Distinct (shop, app) pairs first: a shop with many steps sends each app once.
    pairs = used.groupBy("shop_subdomain", "integration_app").agg(F.bool_or("is_pro_app").alias("is_pro_app"))
    per_shop = pairs.groupBy("shop_subdomain").agg(
        F.count("integration_app").alias("integrations_count"),
        F.count_if(F.col("is_pro_app")).alias("pro_integrations_count"),
        distinct_list("integration_app", ",").alias("integration_list"),
    )
    return per_shop


ADOPTION_DEFAULTS = {"integrations_count": 0, "pro_integrations_count": 0}


def integration_adoption(shops: DataFrame, workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Adoption counts for every staged shop; 0 and NULL list when none."""
    return _per_shop(shops, adoption_summary(workflows, steps), default_values(ADOPTION_DEFAULTS))


def first_workflows(workflows_mart: DataFrame, steps: DataFrame) -> DataFrame:
    """Each shop's earliest live multi-step workflow with the app, key and name of its trigger and
    destination steps, and each of them as a pair."""
    first = latest_per_key(
        _live_multi_step(workflows_mart),
        ["shop_subdomain"],
        [F.col("created_at_pt").asc(), F.col("workflow_id").asc()],
    )
    live = steps.where(F.col("is_deleted") == F.lit(False))
    end = F.struct(F.col("integration_app").alias("app"), F.col("step_key").alias("key"), F.col("step_name").alias("name"))
    ends = live.join(first.select("workflow_id"), "workflow_id", "left_semi").groupBy("workflow_id").agg(
        F.max_by(end, F.when(F.col("step_type") == "input", F.col("position_in_workflow"))).alias("_trigger"),
        F.max_by(end, F.when(F.col("step_type") == "output", F.col("position_in_workflow"))).alias("_destination"),
    )
    trigger, destination = F.col("_trigger"), F.col("_destination")
    return first.join(ends, "workflow_id", "left").select(
        "shop_subdomain",
        "workflow_id",
        F.col("created_at_pt").alias("first_created_at_pt"),
        F.col("workflow_name").alias("first_workflow_name"),
        *[trigger[x].alias(f"first_trigger_{x}") for x in ("app", "key", "name")],
        *[destination[x].alias(f"first_destination_{x}") for x in ("app", "key", "name")],
        *[F.concat(trigger[x], F.lit(" - "), destination[x]).alias(f"first_{x}_pair") for x in ("app", "key", "name")],
        F.col("app_chain").alias("first_app_chain"),
        F.col("step_chain").alias("first_step_chain"),
        F.col("source_destination_pair").alias("first_source_destination_pair"),
    )


def first_workflow_profile(workflows_mart: DataFrame, steps: DataFrame) -> DataFrame:
    """Each shop's earliest live multi-step workflow with its trigger and destination apps."""
    return first_workflows(workflows_mart, steps).select(
        "shop_subdomain", "workflow_id", "first_created_at_pt", "first_trigger_app", "first_destination_app",
        "first_app_chain", "first_step_chain", "first_source_destination_pair",
    )


def virtual_plan(shops: DataFrame, workflows_mart: DataFrame) -> DataFrame:
    """Plan tier implied by the largest live workflow and by pro-app use."""
    base = _per_shop(shops, workflow_summary(workflows_mart), default_values(USAGE_DEFAULTS))
    return base.select("shop_subdomain", *virtual_plan_columns())


def _step_names(spark: SparkSession) -> DataFrame:
    names = {S.INSTALL_STEP[0]: S.INSTALL_STEP[1]}
    for _, _, order, name in S.FUNNEL_STEPS:
        names[order] = name
    return spark.createDataFrame(sorted(names.items()), "step_order int, step_name string")


def is_funnel_event() -> Column:
    """Whether an event's feed and action achieve a funnel step."""
    return reduce(or_, [(F.col("feed") == feed) & (F.col("action") == action) for feed, action, _, _ in S.FUNNEL_STEPS])


def funnel_achievements(shops: DataFrame, events: DataFrame, s: Settings) -> DataFrame:
    """(shop, step_order, achieved_at_pt): the first time each shop reached each step."""
    spark = shops.sparkSession
    steps = F.broadcast(seeds.funnel_steps(spark).select("feed", "action", "step_order"))
    # The plain filter reaches the scan; the join with the step list does not.
    hits = events.where(F.col("user_id").isNotNull() & is_funnel_event()).join(steps, ["feed", "action"]).select(
        F.col("user_id").alias("shop_subdomain"), "step_order", "event_ts"
    )
    # Partial aggregation collapses a busy shop's events before the shuffle.
    firsts = hits.groupBy("shop_subdomain", "step_order").agg(
        times.to_local(F.min("event_ts"), s.tz).alias("achieved_at_pt"))
    installed = shops.select(
        "shop_subdomain", F.lit(S.INSTALL_STEP[0]).alias("step_order"), F.col("first_installed_at_pt").alias("achieved_at_pt")
    ).where(F.col("achieved_at_pt").isNotNull())
    return firsts.join(shops.select("shop_subdomain"), "shop_subdomain", "left_semi").unionByName(installed)


def furthest_steps(shops: DataFrame, events: DataFrame, s: Settings) -> DataFrame:
    """(shop, max_funnel_step, max_funnel_step_achieved_at_pt, step_name) per staged shop
    with any achievement; order of achievement does not matter."""
    ach = funnel_achievements(shops, events, s)
    furthest = ach.groupBy("shop_subdomain").agg(
        F.max("step_order").alias("max_funnel_step"),
        F.max_by("achieved_at_pt", "step_order").alias("max_funnel_step_achieved_at_pt"),
    )
    names = F.broadcast(_step_names(shops.sparkSession).withColumnRenamed("step_order", "max_funnel_step"))
    return furthest.join(names, "max_funnel_step", "left")


def funnel_columns() -> list[Column]:
    """Step name ('7-Activated' once activated) and step flags over max_funnel_step."""
    step = F.col("max_funnel_step")
    name = F.when(F.col("is_activated"), F.lit(S.ACTIVATED_STEP_NAME)).otherwise(
        F.concat(step.cast("string"), F.lit("-"), F.col("step_name"))
    )
    return [
        step.cast("int").alias("max_funnel_step"),
        name.alias("max_funnel_step_name"),
        F.col("max_funnel_step_achieved_at_pt"),
        (step >= 3).alias("has_a_workflow"),
        (step >= 4).alias("has_saved_workflow"),
        (step >= 6).alias("has_enabled_workflow"),
    ]


def funnel_progress(shops: DataFrame, events: DataFrame, activation: DataFrame, s: Settings) -> DataFrame:
    """The furthest funnel step of every staged shop, when it got there, and step flags."""
    base = _per_shop(shops, furthest_steps(shops, events, s)).join(
        activation.select("shop_subdomain", "is_activated"), "shop_subdomain", "left"
    )
    return base.select("shop_subdomain", *funnel_columns())


def funnel_cohort_summary(shops: DataFrame, progress: DataFrame) -> DataFrame:
    return progress.join(shops.select("shop_subdomain", "cohort_week"), "shop_subdomain").groupBy(
        "cohort_week", "max_funnel_step"
    ).agg(F.count(F.lit(1)).alias("shops"))


def uninstall_resolution(shops: DataFrame) -> DataFrame:
    return shops.select("shop_subdomain", "uninstalled_at_pt")
