"""Staged tables: one cleaned, typed row per business entity.

Each function takes raw DataFrames and returns a DataFrame; nothing runs until an action.
Filters on plain columns come first so they reach the Parquet scan, and each JSON column
is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crestline import settings as S
from crestline.functions import documents as J
from crestline.functions import lists, numbers, text, times
from crestline.operators.columns import groom
from crestline.operators.windows import latest_per_key, position
from crestline.settings import Settings
from crestline.sources import seeds
from crestline.sources.schemas import RAW_SCHEMAS

CUSTOM_APP_STATUS = "custom app"
CUSTOM_APP_PLAN = "none (custom app)"
CUSTOM_APP_CURRENCY = "usd"


# ---------------------------------------------------------------- shops

def eligible_installs(installs: DataFrame, s: Settings) -> DataFrame:
    """Install documents that count at all: live, not sandbox, not banned, not a staff plan,
    created before the run. A NULL in any tested field drops the row."""
    live = installs.where(
        (F.col("is_deleted") == F.lit(False))
        & (F.col("provider") != F.lit(S.EXCLUDED_PROVIDERS[0]))
        & ~F.col("status").isin(*S.EXCLUDED_STATUSES)
        & (F.col("created_at") < times.ntz(s.as_of))
    )
    parsed = live.withColumn("_shopify", J.parse("shopify", J.SHOPIFY))
    return parsed.where(~F.col("_shopify.plan_name").isin(*S.STAFF_PLANS))


def install_dates(eligible: DataFrame, contracts: DataFrame, s: Settings) -> DataFrame:
    """First and latest install per shop over all eligible installs and contract start days."""
    points = eligible.select("shop_subdomain", F.col("created_at").alias("_t")).unionByName(
        contracts.select("shop_subdomain", times.date_to_ntz(F.col("first_dt")).alias("_t"))
    )
    agg = points.groupBy("shop_subdomain").agg(
        F.min("_t").alias("first_installed_at_utc"), F.max("_t").alias("latest_installed_at_utc")
    )
    first_pt = times.to_local(F.col("first_installed_at_utc"), s.tz)
    return agg.select(
        "shop_subdomain",
        "first_installed_at_utc",
        "latest_installed_at_utc",
        first_pt.alias("first_installed_at_pt"),
        F.to_date(first_pt).alias("first_installed_on_pt"),
        times.to_local(F.col("latest_installed_at_utc"), s.tz).alias("latest_installed_at_pt"),
        times.week_start(first_pt).alias("cohort_week"),
        times.month_start(first_pt).alias("cohort_month"),
    )


def meta_union(eligible: DataFrame) -> DataFrame:
    """Multiset union of `meta` attributes over a shop's eligible installs: each distinct
    element appears as often as in the install holding it most often."""
    elements = eligible.select(
        "shop_subdomain", "install_id", F.explode(J.attributes("meta")).alias("e")
    ).select("shop_subdomain", "install_id", F.struct(
        F.col("e.name").alias("name"), F.col("e.value").alias("value"), F.col("e.status").alias("status")
    ).alias("e"))
    per_install = elements.groupBy("shop_subdomain", "install_id", "e").agg(F.count(F.lit(1)).alias("n"))
    per_shop = per_install.groupBy("shop_subdomain", "e").agg(F.max("n").alias("n"))
    return per_shop.groupBy("shop_subdomain").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("e", F.col("n").cast("int"))))).alias("meta")
    )


def uninstall_candidates(profiles: DataFrame, contracts: DataFrame) -> DataFrame:
    """Latest known uninstall per shop: profile uninstall times (already Pacific) and contract end days."""
    points = profiles.select(
        F.col("id").alias("shop_subdomain"), F.col("apps_core_uninstalledat").alias("_u")
    ).unionByName(contracts.select("shop_subdomain", times.date_to_ntz(F.col("last_dt")).alias("_u")))
    return points.groupBy("shop_subdomain").agg(F.max("_u").alias("_latest_uninstall"))


def staged_shops(installs: DataFrame, special_accounts: DataFrame, profiles: DataFrame, s: Settings) -> DataFrame:
    """One row per shop with the parsed documents of its staged install."""
    eligible = eligible_installs(installs, s)
    staff = seeds.staff_shops(special_accounts)
    contracts = seeds.contracts(special_accounts)

    candidates = eligible.join(staff, "shop_subdomain", "left_anti").where(
        ~F.col("_shopify.plan_name").isin(*S.PARTNER_PLANS)
    )
    latest = latest_per_key(
        candidates, ["shop_subdomain"], [F.col("created_at").desc(), F.col("install_id").desc()]
    ).select(
        "shop_subdomain", "install_id", F.col("status").alias("_install_status"),
        F.col("created_at").alias("_install_created_at"), "_shopify", J.parse("billing", J.BILLING).alias("_billing"),
        J.parse("analytics", J.ANALYTICS).alias("_analytics"), J.parse("wizard", J.WIZARD).alias("_wizard"),
        J.attributes("entitlements").alias("_entitlements"), *_added_columns(installs),
    )
    contract_flags = contracts.select("shop_subdomain", F.lit(True).alias("_is_contract"))
    # A full outer join cannot broadcast; both sides are one row per shop.
    rows = latest.join(contract_flags, "shop_subdomain", "full")
    is_contract = F.coalesce(F.col("_is_contract"), F.lit(False))
    plan = F.when(is_contract, F.lit(CUSTOM_APP_PLAN)).otherwise(F.col("_shopify.plan_name"))
    has_install = F.col("install_id").isNotNull()
    status = F.when(has_install, F.col("_install_status")).otherwise(F.lit(CUSTOM_APP_STATUS))
    currency = F.when(is_contract, F.lit(CUSTOM_APP_CURRENCY)).otherwise(F.col("_shopify.currency"))

    dates = install_dates(eligible, contracts, s)
    uninstalls = uninstall_candidates(profiles, contracts)
    joined = rows.join(dates, "shop_subdomain", "left").join(uninstalls, "shop_subdomain", "left")
    uninstalled = F.when(has_install & (status != F.lit("active")), F.col("_latest_uninstall"))
    return joined.select(
        "shop_subdomain",
        "install_id",
        status.alias("status"),
        plan.alias("shopify_plan_name"),
        "first_installed_at_utc",
        "latest_installed_at_utc",
        "first_installed_at_pt",
        "first_installed_on_pt",
        "latest_installed_at_pt",
        "cohort_week",
        "cohort_month",
        uninstalled.cast("timestamp_ntz").alias("uninstalled_at_pt"),
        times.minute_boundaries(F.col("latest_installed_at_pt"), uninstalled.cast("timestamp_ntz")).alias(
            "minutes_until_uninstall"
        ),
        is_contract.alias("is_custom_app"),
        F.coalesce(plan.isin(*S.ZOMBIE_PLANS), F.lit(False)).alias("is_shopify_zombie_plan"),
        currency.alias("currency"),
        "_install_created_at",
        "_shopify",
        "_billing",
        "_analytics",
        "_wizard",
        "_entitlements",
        *(["_added"] if "_added" in latest.columns else []),
    )


def _added_columns(installs: DataFrame) -> list[Column]:
    """The business columns that the source gained since its schema was declared, in one struct `_added`."""
    declared = StructType.fromDDL(RAW_SCHEMAS["shop_installs"]).names
    added = groom(installs, exclude=declared).columns
    return [F.struct(*(F.col(f"`{c}`") for c in added)).alias("_added")] if added else []


STG_SHOPS_COLUMNS = (
    "shop_subdomain", "install_id", "status", "shopify_plan_name", "first_installed_at_utc",
    "latest_installed_at_utc", "first_installed_at_pt", "first_installed_on_pt",
    "latest_installed_at_pt", "cohort_week", "cohort_month", "uninstalled_at_pt",
    "minutes_until_uninstall", "is_custom_app", "is_shopify_zombie_plan",
)


def stg_shops(staged: DataFrame) -> DataFrame:
    """The published staged shop table. Columns that the install documents gained come last, in lower case; one
    named like a published column gets the prefix `install_`."""
    if "_added" not in staged.columns:
        return staged.select(*STG_SHOPS_COLUMNS)
    names = {c: c.lower() for c in staged.schema["_added"].dataType.names}
    added = [F.col("_added")[c].alias(f"install_{n}" if n in STG_SHOPS_COLUMNS else n) for c, n in names.items()]
    return staged.select(*STG_SHOPS_COLUMNS, *added)


# ---------------------------------------------------------------- billing and entitlements

def daily_plan_revenue(price: Column, interval: Column) -> Column:
    """Price spread over a year for annual plans, over 30 days otherwise, to 20 decimals."""
    p = price.try_cast("decimal(34,16)")
    days = F.when(interval == F.lit("annual"), F.lit(365)).otherwise(F.lit(30)).cast("decimal(3,0)")
    return (p / days).cast("decimal(38,20)")


def billing_columns(b: Column) -> list[Column]:
    """Typed billing fields from a parsed billing document `b`."""
    price = numbers.whole_number(b["plan_price"])
    interval = F.coalesce(b["plan"]["interval"], b["plan_interval"])
    return [
        b["plan_name"].alias("plan_name"),
        price.alias("plan_price"),
        interval.alias("plan_interval"),
        daily_plan_revenue(price, interval).alias("daily_plan_revenue"),
        times.epoch_millis_or_iso(b["plan"]["trial_ends"]).alias("trial_ends_at"),
        F.coalesce(b["method"]["name"], F.lit("shopify")).alias("billing_method"),
        F.coalesce(b["overage"]["last_count"].try_cast("long"), F.lit(0).cast("long")).alias("overage_last_count"),
        b["plan"]["status"].alias("plan_status"),
    ]


BILLING_COLUMNS = (
    "plan_name", "plan_price", "plan_interval", "daily_plan_revenue", "trial_ends_at", "billing_method",
    "overage_last_count", "plan_status",
)


def plan_use_columns(b: Column) -> list[Column]:
    """How far the current plan is used up, its balances and dates, from a parsed billing document `b`."""
    plan = b["plan"]
    return [
        plan["id"].alias("plan_id"),
        b["plan_type"].alias("plan_type"),
        *[plan[x].try_cast("double").alias(name) for x, name in (
            ("used", "plan_used"), ("percent_used", "plan_percent_used"), ("days_complete", "plan_days_complete"),
            ("percent_complete", "plan_percent_complete"), ("trial_days", "trial_days"),
        )],
        numbers.whole_number(plan["balance_used"]).alias("balance_used"),
        numbers.whole_number(plan["balance_remaining"]).alias("balance_remaining"),
        F.to_date(times.epoch_millis_or_iso(plan["billing_on"])).alias("billing_on"),
        plan["overlimit_date"].alias("overlimit_date"),
        times.epoch_millis_or_iso(plan["updated_at"]).alias("billing_updated_at"),
    ]


PLAN_USE_COLUMNS = (
    "plan_id", "plan_type", "plan_used", "plan_percent_used", "plan_days_complete", "plan_percent_complete",
    "trial_days", "balance_used", "balance_remaining", "billing_on", "overlimit_date", "billing_updated_at",
)


def stg_billing_accounts(staged: DataFrame) -> DataFrame:
    """Typed billing fields of each staged shop that has an install document."""
    with_doc = staged.where(F.col("install_id").isNotNull())
    return with_doc.select("shop_subdomain", *billing_columns(F.col("_billing")))


def stg_entitlements(staged: DataFrame) -> DataFrame:
    """One row per entitlement element of each staged shop with an install document."""
    return staged.where(F.col("install_id").isNotNull()).select(
        "shop_subdomain", F.explode("_entitlements").alias("e")
    ).select(
        "shop_subdomain",
        F.col("e.name").alias("attribute_name"),
        F.col("e.value").alias("attribute_value"),
        F.col("e.status").alias("attribute_status"),
    )


# ---------------------------------------------------------------- workflows and steps

def stg_workflows(workflows: DataFrame, shops: DataFrame, s: Settings) -> DataFrame:
    """Workflows of staged shops, deleted ones included, without the system template
    (a NULL template is dropped too)."""
    kept = workflows.where(
        (F.col("created_at") < times.ntz(s.as_of)) & (F.col("template") != F.lit(S.SYSTEM_TEMPLATE))
    ).join(shops.select("shop_subdomain"), "shop_subdomain", "left_semi")
    return kept.select(
        "workflow_id",
        "shop_subdomain",
        F.col("name").alias("workflow_name"),
        F.col("template").alias("template_name"),
        F.col("enabled").alias("is_enabled"),
        "is_premium",
        "is_deleted",
        times.to_local(F.col("created_at"), s.tz).alias("created_at_pt"),
        times.to_local(F.col("updated_at"), s.tz).alias("updated_at_pt"),
    )


def named_steps(steps: DataFrame, s: Settings) -> DataFrame:
    """Steps created before the run with names, keys, descriptions and positions; no shop yet.

    Positions rank by weight within (workflow, step type), deleted steps included; ties and
    NULL weights (last) break by step id."""
    base = steps.where(F.col("created_at") < times.ntz(s.as_of))
    base = position(
        base,
        ["workflow_id", "trigger_type"],
        [F.col("weight").asc_nulls_last(), F.col("step_id").asc()],
        "position_in_workflow",
    )
    op = F.coalesce(F.col("operation_id"), F.concat(F.col("entity"), F.lit("_"), F.col("action")))
    name = F.concat(F.col("app"), F.lit(" - "), F.coalesce(op, F.col("app")))
    is_order_op = op.like("order_%")
    deleted_prefix = F.lit("DELETED - ")
    key = F.when(F.col("is_deleted"), F.concat(deleted_prefix, F.col("key"))).otherwise(F.col("key"))
    custom = F.when(F.col("is_deleted"), F.concat(deleted_prefix, F.col("trigger_name"))).otherwise(
        F.col("trigger_name")
    )
    description = J.parse("metadata", J.STEP_METADATA)["description"]
    return base.select(
        F.col("step_id").alias("workflow_step_id"),
        "workflow_id",
        F.col("trigger_type").alias("step_type"),
        F.col("app").alias("integration_app"),
        "is_deleted",
        F.col("weight").alias("step_weight"),
        F.when(is_order_op, F.replace(op, F.lit("order_"), F.lit("orders_"))).otherwise(op).alias("operation_id"),
        F.when(is_order_op, F.replace(name, F.lit("order_"), F.lit("orders_"))).otherwise(name).alias("step_name"),
        key.alias("step_key"),
        text.strip_prefixes(custom, ["In: ", "Out: "]).alias("step_custom_name"),
        F.nullif(description, F.lit("")).alias("description"),
        F.col("position_in_workflow").cast("int").alias("position_in_workflow"),
        F.col("app").isin(*S.PRO_APPS).alias("is_pro_app"),
        times.to_local(F.col("created_at"), s.tz).alias("created_at_pt"),
    )


STEP_COLUMNS = (
    "workflow_step_id", "workflow_id", "shop_subdomain", "step_type", "integration_app", "is_deleted",
    "step_weight", "operation_id", "step_name", "step_key", "step_custom_name", "description",
    "position_in_workflow", "is_pro_app", "created_at_pt",
)


def stg_workflow_steps(named: DataFrame, workflows: DataFrame) -> DataFrame:
    """Named, positioned steps with their workflow's shop (NULL for orphans)."""
    shop_of = workflows.select("workflow_id", "shop_subdomain")
    return named.join(shop_of, "workflow_id", "left").select(*STEP_COLUMNS)


# ---------------------------------------------------------------- currencies and profiles

def currency_rates(fx_rates: DataFrame, s: Settings) -> DataFrame:
    """Latest USD-based rate per quote currency (largest value on a repeated day), plus USD at 1."""
    quotes = fx_rates.where(
        (F.col("base_currency_id") == F.lit("USD"))
        & (times.date_to_ntz(F.col("rate_date")) < times.ntz(s.as_of))
        & F.col("value").isNotNull()
    )
    latest = quotes.groupBy(F.col("quote_currency_id").alias("currency")).agg(
        F.max(F.struct("rate_date", "value")).alias("_m")
    ).select("currency", F.col("_m.value").alias("rate"), F.col("_m.rate_date").alias("rate_date"))
    usd = latest.sparkSession.range(1).select(
        F.lit("USD").alias("currency"), F.lit(1.0).alias("rate"), F.lit(None).cast("date").alias("rate_date")
    )
    # The identity row only fills in when the feed has no USD quote: a quote wins.
    both = latest.withColumn("_added", F.lit(0)).unionByName(usd.withColumn("_added", F.lit(1)))
    return latest_per_key(both, ["currency"], [F.col("_added").asc()]).drop("_added")


def app_installed(app_stem: str) -> Column:
    return F.col(f"apps_{app_stem}_installedat")


def app_owned(app_stem: str) -> Column:
    return F.coalesce(F.col(f"apps_{app_stem}_isactive"), app_installed(app_stem).isNotNull())


def latest_profiles(profiles: DataFrame, s: Settings) -> DataFrame:
    """The newest profile version per user (coalesce(uuid, id)) updated before the run."""
    current = profiles.where(F.col("updatedat") < times.ntz(s.as_of)).withColumn(
        "user_key", F.coalesce(F.col("uuid"), F.col("id"))
    )
    return latest_per_key(
        current, ["user_key"], [F.col("updatedat").desc(), F.col("profile_row_id").desc()]
    )


def rated_profiles(profiles: DataFrame, rates: DataFrame) -> DataFrame:
    """Profile versions with the USD `rate` of their currency."""
    # One row per currency code, so the rate table stays small at any data size.
    by_code = F.broadcast(rates.select(F.col("currency").alias("analytics_currency"), "rate"))
    return profiles.join(by_code, "analytics_currency", "left")


def stg_profiles(rated: DataFrame, s: Settings) -> DataFrame:
    """Latest cross-app profile per user with plan, USD GMV and app ownership."""
    installs = [F.coalesce(app_installed(stem), times.ntz(s.as_of)) for _, stem in S.SIBLING_APPS]
    return rated.select(
        "user_key",
        F.col("id").alias("shop_subdomain"),
        F.col("shopify_planname").alias("plan_name"),
        (F.col("analytics_gmv") * F.col("rate")).alias("gmv_usd"),
        F.col("rate").isNull().alias("currency_not_supported"),
        lists.canonical_list(F.col("apps_core_meta_appsused_value"), S.UTILITY_APPS).alias("apps_used"),
        F.least(*installs).alias("first_installed_at"),
        *[app_owned(stem).alias(f"has_{app}") for app, stem in S.SIBLING_APPS],
    )


def workflow_soft_delete_split(workflows: DataFrame) -> DataFrame:
    """Live, deleted and unflagged workflow counts per shop; a NULL flag is in neither split."""
    return workflows.groupBy("shop_subdomain").agg(
        F.count_if(F.col("is_deleted") == F.lit(False)).alias("live"),
        F.count_if(F.col("is_deleted") == F.lit(True)).alias("deleted"),
        F.count_if(F.col("is_deleted").isNull()).alias("unflagged"),
    )


def date_spine(installs: DataFrame, s: Settings) -> DataFrame:
    """One `date_day` per day from the first install day to the day before the run, so daily
    metrics can be joined onto a calendar with no gaps. The span is bounded by the calendar,
    not by the data size."""
    first = installs.where(F.col("created_at") < times.ntz(s.as_of)).agg(F.to_date(F.min("created_at")).alias("_d"))
    last = F.date_sub(F.lit(s.as_of.date()), 1)
    return first.where(F.col("_d") <= last).select(
        F.explode(F.sequence(F.col("_d"), last, F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
