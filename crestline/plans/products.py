"""Cross-app products: ownership, lead qualification, app lists, installs and event phases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline import settings as S
from crestline.functions import documents as J
from crestline.functions import lists, times
from crestline.plans.shop_features import latest_profile_per_shop
from crestline.plans.staging import app_installed, app_owned, rated_profiles
from crestline.settings import Settings

SIBLINGS = tuple((app, stem) for app, stem in S.SIBLING_APPS if app != S.MAIN_APP)
MAIN_STEM = dict(S.SIBLING_APPS)[S.MAIN_APP]


def apps_used_cleanup(profiles: DataFrame) -> DataFrame:
    """Per profile version: the app list sorted, with one of each utility app removed."""
    return profiles.select(
        "profile_row_id",
        lists.canonical_list(F.col("apps_core_meta_appsused_value"), S.UTILITY_APPS).alias("apps_used"),
    )


def _count_true(flags: list[Column]) -> Column:
    total = F.lit(0)
    for f in flags:
        total = total + F.when(f, 1).otherwise(0)
    return total.cast("int")


def product_ownership(latest: DataFrame) -> DataFrame:
    """Per user: owned and ever-installed flags for every app, the owned count, and any sibling."""
    cols = []
    owned = []
    for app, stem in S.SIBLING_APPS:
        cols += [app_owned(stem).alias(f"has_{app}"), app_installed(stem).isNotNull().alias(f"ever_{app}")]
        owned.append(app_owned(stem))
    sibling_owned = [app_owned(stem) for _, stem in SIBLINGS]
    any_sibling = F.lit(False)
    for f in sibling_owned:
        any_sibling = any_sibling | F.coalesce(f, F.lit(False))
    return latest.select("user_key", *cols, _count_true(owned).alias("owned_count"), any_sibling.alias("has_any_sibling"))


def lead_columns() -> list[Column]:
    """Marketing-qualified (GMV or plan), product-qualified (a sibling app came first) and the first
    app, of a profile version with the `rate` of its currency."""
    gmv, plan = F.col("analytics_gmv") * F.col("rate"), F.col("shopify_planname")
    mql = F.when(gmv.isNull() & plan.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(gmv > S.MQL_GMV_USD, F.lit(False)) | F.coalesce(plan.isin(*S.MQL_PLANS), F.lit(False))
    )
    core_at = app_installed(MAIN_STEM)
    before_core = [(app, app_installed(stem) < core_at) for app, stem in SIBLINGS]
    pql = F.lit(False)
    for _, cond in before_core:
        pql = pql | F.coalesce(cond, F.lit(False))
    first = None
    for app, cond in before_core:
        first = F.when(cond, F.lit(app)) if first is None else first.when(cond, F.lit(app))
    first = first.otherwise(F.lit(S.MAIN_APP))
    return [mql.alias("is_mql"), pql.alias("is_pql"), first.alias("first_product")]


def lead_qualification(rated: DataFrame) -> DataFrame:
    """Lead flags per user with a key."""
    return rated.where(F.col("user_key").isNotNull()).select("user_key", *lead_columns())


def shop_profiles(profiles: DataFrame, rates: DataFrame, s: Settings) -> DataFrame:
    """Activation date, app list, app ownership and lead flags of each shop's latest profile version."""
    latest = rated_profiles(latest_profile_per_shop(profiles, s), rates)
    return latest.select(
        F.col("id").alias("shop_subdomain"),
        F.to_date("apps_core_meta_activatedat_value").alias("activation_date_pt"),
        lists.canonical_list(F.col("apps_core_meta_appsused_value"), S.UTILITY_APPS).alias("apps_used"),
        *[app_owned(stem).alias(f"has_{app}") for app, stem in S.SIBLING_APPS],
        _count_true([app_owned(stem) for _, stem in S.SIBLING_APPS]).alias("owned_count"),
        *lead_columns(),
    )


def sibling_app_facts(stg_profiles: DataFrame, ltv: DataFrame, staff: DataFrame) -> DataFrame:
    """Live flags of every app, their count, and lifetime value, for non-staff users."""
    users = stg_profiles.join(staff, "shop_subdomain", "left_anti")
    live = [F.col(f"has_{app}") for app, _ in S.SIBLING_APPS]
    j = users.join(ltv.select("shop_subdomain", "ltv_total"), "shop_subdomain", "left")
    return j.select(
        "user_key",
        "shop_subdomain",
        *[F.col(f"has_{app}").alias(f"{app}_is_live") for app, _ in S.SIBLING_APPS],
        _count_true(live).alias("live_app_count"),
        F.coalesce(F.col("ltv_total"), F.lit(0).cast("decimal(38,2)")).alias("ltv_total"),
    )


def product_installs(installs: DataFrame, staff: DataFrame, s: Settings) -> DataFrame:
    """Per live install of a non-staff shop: app tag, Pacific install time and plan."""
    live = installs.where(F.col("is_deleted") == F.lit(False)).join(staff, "shop_subdomain", "left_anti")
    return live.select(
        "install_id",
        "shop_subdomain",
        F.lit(S.MAIN_APP).alias("app"),
        times.to_local(F.col("created_at"), s.tz).alias("installed_at_pt"),
        J.parse("shopify", J.SHOPIFY)["plan_name"].alias("plan_name"),
        "status",
    )


def event_phase(events: DataFrame, profiles: DataFrame, s: Settings) -> DataFrame:
    """Each product event labelled 'activated' at or after the shop's activation, else 'onboarding'."""
    act = latest_profile_per_shop(profiles, s).select(
        F.col("id").alias("user_id"), F.col("apps_core_meta_activatedat_value").alias("_act")
    )
    # Events without a user match nothing; joined, they would all meet in one task.
    anonymous = events.where(F.col("user_id").isNull()).withColumn("_act", F.lit(None).cast("timestamp_ntz"))
    j = events.where(F.col("user_id").isNotNull()).join(act, "user_id", "left").unionByName(anonymous)
    local = times.to_local(F.col("event_ts"), s.tz)
    phase = F.when(F.col("_act").isNotNull() & (local >= F.col("_act")), F.lit("activated")).otherwise(
        F.lit("onboarding")
    )
    return j.select("event_id", "user_id", "action", "event_ts", phase.alias("phase"))


def billing_detail(installs: DataFrame, staff: DataFrame) -> DataFrame:
    """The older billing layout per live, non-staff install: period bounds and fallback paths."""
    live = installs.where(F.col("is_deleted") == F.lit(False)).join(staff, "shop_subdomain", "left_anti")
    b = live.select("install_id", "shop_subdomain", J.parse("billing", J.BILLING).alias("b"))

    def as_date(c: Column) -> Column:
        return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(c, 1, 10).try_cast("date"))

    return b.select(
        "install_id",
        "shop_subdomain",
        F.coalesce(as_date(F.col("b.plan_start")), as_date(F.col("b.plan.start"))).alias("plan_start"),
        F.col("b.plan_volume").try_cast("long").alias("plan_volume"),
        F.coalesce(F.col("b.method.chargebee_id"), F.col("b.method.shopify_id")).alias("method_id"),
        F.coalesce(F.col("b.plan.interval"), F.col("b.plan_interval")).alias("interval"),
        as_date(F.col("b.plan.billing_on")).alias("billing_on"),
    )
