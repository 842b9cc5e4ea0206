"""Marts: the published charge, step, workflow and shop tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline import settings as S
from crestline.functions import text, times
from crestline.plans import products, staging
from crestline.plans import shop_features as SF
from crestline.operators.chains import ordered_chain
from crestline.settings import Settings

CHAIN_SEP = " • "


def mart_charges(charges: DataFrame, shops: DataFrame, s: Settings) -> DataFrame:
    """Usage charges of staged shops with Pacific time and date."""
    local = times.to_local(F.col("created_at"), s.tz)
    return charges.join(shops.select("shop_subdomain"), "shop_subdomain", "left_semi").select(
        "charge_id", "shop_subdomain", "subscription_id", "billed_count", "billed_amount",
        local.alias("charged_at_pt"), F.to_date(local).alias("charged_on_pt"),
    )


MART_STEP_COLUMNS = (
    "workflow_step_id", "workflow_id", "shop_subdomain", "step_type", "integration_app", "is_deleted",
    "step_name", "position_in_workflow",
)


def mart_workflow_steps(steps: DataFrame) -> DataFrame:
    """Staged steps whose workflow is staged."""
    return steps.where(F.col("shop_subdomain").isNotNull()).select(*MART_STEP_COLUMNS)


def workflow_step_summary(steps: DataFrame) -> DataFrame:
    """Per workflow, one pass over its steps: counts, chains, descriptions and endpoints."""
    live = "NOT is_deleted"
    deleted = "is_deleted"
    order = ["step_type", "position_in_workflow"]
    is_live = ~F.col("is_deleted")
    endpoint = F.struct(F.col("integration_app").alias("app"), F.col("step_name").alias("name"))
    return steps.groupBy("workflow_id").agg(
        F.bool_or(is_live & F.col("is_pro_app")).alias("has_pro_app"),
        # Step ids are unique in the step table, so plain counts are the distinct counts (and
        # keep this a single hash aggregate, with no distinct-expansion of the input).
        F.count_if(is_live).alias("step_count"),
        F.count_if(F.col("is_deleted")).alias("deleted_step_count"),
        ordered_chain("integration_app", order, CHAIN_SEP, live).alias("app_chain"),
        ordered_chain("step_name", order, CHAIN_SEP, live).alias("step_chain"),
        ordered_chain("integration_app", order, CHAIN_SEP, deleted).alias("deleted_app_chain"),
        ordered_chain("concat(integration_app, ' → ', step_name)", order, CHAIN_SEP, deleted).alias(
            "deleted_step_chain"
        ),
        ordered_chain("description", order, CHAIN_SEP, live).alias("step_descriptions"),
        F.min_by(endpoint, F.when(is_live & (F.col("step_type") == "input"), F.col("workflow_step_id"))).alias("_trigger"),
        F.max_by(endpoint, F.when(is_live & (F.col("step_type") == "output"), F.col("workflow_step_id"))).alias(
            "_destination"
        ),
    )


MART_WORKFLOW_COLUMNS = (
    "workflow_id", "shop_subdomain", "has_pro_app", "step_count", "deleted_step_count",
    "step_count_with_deleted", "app_chain", "step_chain", "app_chain_with_deleted",
    "step_chain_with_deleted", "step_descriptions", "trigger_app", "trigger_step_name",
    "destination_app", "destination_step_name", "source_destination_pair", "is_from_template", "is_puc",
)


def workflows_full(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Every staged workflow with its step summary and the workflow's own fields.

    `steps` needs no shop column: steps are summarised per workflow first and the summary
    joins the staged workflows once, so the staged-shop plan is not repeated for steps."""
    summary = workflow_step_summary(steps)
    j = workflows.join(summary, "workflow_id", "left")
    zero = F.lit(0).cast("long")
    step_count = F.coalesce(F.col("step_count"), zero)
    deleted_count = F.coalesce(F.col("deleted_step_count"), zero)
    return j.select(
        "workflow_id",
        "shop_subdomain",
        F.coalesce(F.col("has_pro_app"), F.lit(False)).alias("has_pro_app"),
        step_count.alias("step_count"),
        deleted_count.alias("deleted_step_count"),
        (step_count + deleted_count).alias("step_count_with_deleted"),
        "app_chain",
        "step_chain",
        F.coalesce(F.col("app_chain"), F.col("deleted_app_chain")).alias("app_chain_with_deleted"),
        F.coalesce(F.col("step_chain"), F.col("deleted_step_chain")).alias("step_chain_with_deleted"),
        "step_descriptions",
        F.col("_trigger.app").alias("trigger_app"),
        F.col("_trigger.name").alias("trigger_step_name"),
        F.col("_destination.app").alias("destination_app"),
        F.col("_destination.name").alias("destination_step_name"),
        F.concat(F.col("_trigger.app"), F.lit(" - "), F.col("_destination.app")).alias("source_destination_pair"),
        F.coalesce(F.col("template_name").isNotNull() & (F.col("template_name") != ""), F.lit(False)).alias(
            "is_from_template"
        ),
        F.coalesce(text.like_any_ci(F.col("app_chain"), S.PUC_PATTERNS), F.lit(False)).alias("is_puc"),
        "workflow_name",
        "template_name",
        "is_enabled",
        "is_premium",
        "is_deleted",
        "created_at_pt",
        "updated_at_pt",
    )


def mart_workflows(full: DataFrame) -> DataFrame:
    return full.select(*MART_WORKFLOW_COLUMNS)


def store_columns(s: Settings) -> list[Column]:
    """The store's country and creation time, its order counts, plan at install and setup state."""
    orders, initial = F.col("_analytics.orders"), F.col("_analytics.initial")
    return [
        F.col("currency"),
        F.col("_shopify.country").alias("country"),
        times.to_local(times.parse_iso_utc(F.col("_shopify.created_at")), s.tz).alias("store_created_at_pt"),
        orders["count"].try_cast("long").alias("orders_count"),
        initial["orders_count"].try_cast("long").alias("initial_orders_count"),
        initial["shopify_plan_name"].alias("initial_shopify_plan_name"),
        F.coalesce(F.col("_wizard.builder.step") == "complete", F.lit(False)).alias("is_wizard_completed"),
    ]


STORE_COLUMNS = (
    "currency", "country", "store_created_at_pt", "orders_count", "initial_orders_count",
    "initial_shopify_plan_name", "is_wizard_completed",
)


def is_in_trial(s: Settings) -> Column:
    """Whether the trial ends on the day of the run or later, by the reporting calendar."""
    def day(ts: Column) -> Column:
        return F.to_date(times.to_local(ts, s.tz))

    return F.coalesce(day(F.col("trial_ends_at")) >= day(times.ntz(s.as_of)), F.lit(False))


def mart_shops(
    staged: DataFrame,
    rates: DataFrame,
    entitlements: DataFrame,
    meta: DataFrame,
    profiles: DataFrame,
    workflows_mart: DataFrame,
    workflows: DataFrame,
    named_steps: DataFrame,
    events: DataFrame,
    s: Settings,
) -> DataFrame:
    """The wide shop profile: one row per staged shop.

    Fields that come from the staged install itself (billing, GMV in USD and its tier,
    store age) are one projection; the GMV means come from a small per-month table. Every
    other feature is aggregated to one row per shop, joined once on `shop_subdomain` with
    no fan-out, and its defaults are filled in a single final projection."""
    has_doc = F.col("install_id").isNotNull()
    billing = [F.when(has_doc, c).alias(name) for c, name in zip(
        staging.billing_columns(F.col("_billing")), staging.BILLING_COLUMNS
    )]
    base = SF.with_rate(staged, rates).select(
        *staging.STG_SHOPS_COLUMNS, "_shopify", *store_columns(s), *billing,
        *staging.plan_use_columns(F.col("_billing")), *SF.gmv_columns(),
    )
    base = base.select("*", SF.gmv_tier(), *SF.age_columns())
    base = SF.with_cohort_means(base).select("*", *SF.benchmark_columns()).drop("_cm", "_cohort_mean", "_all_mean")

    first = SF.first_workflows(workflows_mart, named_steps).withColumnRenamed("workflow_id", "first_workflow_id")
    sparse = [
        SF.workflow_summary(workflows_mart),
        SF.adoption_summary(workflows, named_steps),
        SF.furthest_steps(staged.select(*staging.STG_SHOPS_COLUMNS), events, s),
        products.shop_profiles(profiles, rates, s),
        SF.launch_dates(meta),
        SF.entitlement_summary(entitlements),
        first,
    ]
    out = base
    for f in sparse:
        out = out.join(f, "shop_subdomain", "left")
    fills = {**SF.default_values(SF.USAGE_DEFAULTS), **SF.default_values(SF.ADOPTION_DEFAULTS),
             "has_csm_support": F.lit(False)}
    out = out.select(*[F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c) for c in out.columns])
    out = out.withColumn("is_activated", F.col("activation_date_pt").isNotNull())
    links = [text.deep_link(s.shop_link_template, F.col("shop_subdomain")).alias("shop_link")] if s.shop_link_template else []
    return out.select(
        *staging.STG_SHOPS_COLUMNS,
        *links,
        *STORE_COLUMNS,
        *staging.BILLING_COLUMNS,
        *staging.PLAN_USE_COLUMNS,
        is_in_trial(s).alias("is_in_trial"),
        "workflows_count", "enabled_workflows_count", "templates_count", "is_using_pro_apps", "is_puc",
        "integrations_count", "pro_integrations_count", "integration_list",
        *SF.funnel_columns(),
        "is_activated",
        F.when(F.col("is_activated"), "activated").otherwise("onboarding").alias("funnel_phase"),
        *SF.activation_columns()[1:],
        "launch_session_date",
        F.col("launch_session_date").isNotNull().alias("has_launch_session"),
        "price_per_action", "has_csm_support",
        "gmv_usd", "initial_gmv_usd", "currency_not_supported", "gmv_vs_all", "initial_gmv_vs_cohort", "gmv_tier",
        "age_days", "age_bucket",
        "first_workflow_id", "first_workflow_name", "first_created_at_pt", "first_trigger_app", "first_destination_app",
        "first_trigger_key", "first_destination_key", "first_trigger_name", "first_destination_name",
        "first_app_pair", "first_key_pair", "first_name_pair",
        "first_app_chain", "first_step_chain", "first_source_destination_pair",
        "max_steps", "max_steps_with_deleted", "source_destination_pairs",
        "apps_used", *[f"has_{app}" for app, _ in S.SIBLING_APPS], "owned_count", "is_mql", "is_pql", "first_product",
        *SF.virtual_plan_columns(),
    )
