"""A Workspace wires raw sources to models for one run.

Each model is built once per workspace and reused by every model that depends on it, so a
mart that needs the staged shops four times plans one staged-shop subtree (Spark reuses
the identical exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crestline.operators import joins, json_paths
from crestline.plans import activity, attribution, facts, marts, products, quality, reports, revenue, shop_features, staging, tasks, timeline
from crestline.settings import Settings
from crestline.sources import seeds
from crestline.sources.storage import saved
from crestline.sources.tables import Sources, schema_drift


class Workspace:
    def __init__(self, spark: SparkSession, root: str | None, settings: Settings | None = None, overrides=None):
        self.spark = spark
        self.settings = settings or Settings()
        self.src = Sources(spark, root, overrides)

    # raw tables -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return self.src.table(name)

    def materialize(self, *names: str) -> "Workspace":
        """Write the named models to tables so every model built on them reads the columns it needs
        instead of re-planning (and re-running) their whole lineage."""
        for name in names:
            self.__dict__[name] = saved(getattr(self, name), name)
        return self

    @cached_property
    def contracts(self) -> DataFrame:
        return seeds.contracts(self.raw("special_accounts"))

    @cached_property
    def staff(self) -> DataFrame:
        return seeds.staff_shops(self.raw("special_accounts"))

    # staging ------------------------------------------------------------
    @cached_property
    def eligible_installs(self) -> DataFrame:
        return staging.eligible_installs(self.raw("shop_installs"), self.settings)

    @cached_property
    def staged_shops(self) -> DataFrame:
        return staging.staged_shops(
            self.src.with_added("shop_installs"), self.raw("special_accounts"), self.raw("user_profiles"), self.settings
        )

    @cached_property
    def stg_shops(self) -> DataFrame:
        return staging.stg_shops(self.staged_shops)

    @cached_property
    def stg_billing_accounts(self) -> DataFrame:
        return staging.stg_billing_accounts(self.staged_shops)

    @cached_property
    def stg_entitlements(self) -> DataFrame:
        return staging.stg_entitlements(self.staged_shops)

    @cached_property
    def stg_workflows(self) -> DataFrame:
        return staging.stg_workflows(self.raw("workflows"), self.stg_shops, self.settings)

    @cached_property
    def named_steps(self) -> DataFrame:
        return staging.named_steps(self.raw("workflow_steps"), self.settings)

    @cached_property
    def stg_workflow_steps(self) -> DataFrame:
        return staging.stg_workflow_steps(self.named_steps, self.stg_workflows)

    @cached_property
    def currency_rates(self) -> DataFrame:
        return staging.currency_rates(self.raw("fx_rates"), self.settings)

    @cached_property
    def stg_profiles(self) -> DataFrame:
        return staging.stg_profiles(staging.rated_profiles(self.latest_profiles, self.currency_rates), self.settings)

    @cached_property
    def latest_profiles(self) -> DataFrame:
        return staging.latest_profiles(self.raw("user_profiles"), self.settings)

    @cached_property
    def meta_union(self) -> DataFrame:
        return staging.meta_union(self.eligible_installs)

    @cached_property
    def install_dates(self) -> DataFrame:
        return staging.install_dates(self.eligible_installs, self.contracts, self.settings)

    # shop features --------------------------------------------------------
    @cached_property
    def launch_sessions(self) -> DataFrame:
        return shop_features.launch_sessions(self.stg_shops, self.meta_union)

    @cached_property
    def shop_activation(self) -> DataFrame:
        return shop_features.shop_activation(
            self.stg_shops, self.raw("user_profiles"), self.launch_sessions, self.settings
        )

    @cached_property
    def entitlement_features(self) -> DataFrame:
        return shop_features.entitlement_features(self.stg_shops, self.stg_entitlements)

    @cached_property
    def gmv_in_usd(self) -> DataFrame:
        return shop_features.gmv_in_usd(self.staged_shops, self.currency_rates)

    @cached_property
    def gmv_cohort_benchmark(self) -> DataFrame:
        return shop_features.gmv_cohort_benchmark(self.stg_shops, self.gmv_in_usd)

    @cached_property
    def gmv_value_tiers(self) -> DataFrame:
        return shop_features.gmv_value_tiers(self.gmv_in_usd)

    @cached_property
    def shop_age_buckets(self) -> DataFrame:
        return shop_features.shop_age_buckets(self.staged_shops)

    @cached_property
    def workflows_full(self) -> DataFrame:
        return marts.workflows_full(self.stg_workflows, self.named_steps)

    @cached_property
    def mart_workflows(self) -> DataFrame:
        return marts.mart_workflows(self.workflows_full)

    @cached_property
    def mart_workflow_steps(self) -> DataFrame:
        return marts.mart_workflow_steps(self.stg_workflow_steps)

    @cached_property
    def mart_charges(self) -> DataFrame:
        return marts.mart_charges(self.raw("usage_charges"), self.stg_shops, self.settings)

    @cached_property
    def shop_workflow_usage(self) -> DataFrame:
        return shop_features.shop_workflow_usage(self.stg_shops, self.workflows_full)

    @cached_property
    def integration_adoption(self) -> DataFrame:
        return shop_features.integration_adoption(self.stg_shops, self.stg_workflows, self.named_steps)

    @cached_property
    def first_workflow_profile(self) -> DataFrame:
        return shop_features.first_workflow_profile(self.workflows_full, self.named_steps)

    @cached_property
    def virtual_plan(self) -> DataFrame:
        return shop_features.virtual_plan(self.stg_shops, self.workflows_full)

    @cached_property
    def funnel_progress(self) -> DataFrame:
        return shop_features.funnel_progress(
            self.stg_shops, self.raw("product_events"), self.shop_activation, self.settings
        )

    @cached_property
    def funnel_cohort_summary(self) -> DataFrame:
        return shop_features.funnel_cohort_summary(self.stg_shops, self.funnel_progress)

    @cached_property
    def mart_shops(self) -> DataFrame:
        return marts.mart_shops(
            self.staged_shops,
            self.currency_rates,
            self.stg_entitlements,
            self.meta_union,
            self.raw("user_profiles"),
            self.workflows_full,
            self.stg_workflows,
            self.named_steps,
            self.raw("product_events"),
            self.settings,
        )

    # tasks ------------------------------------------------------------------
    @cached_property
    def parsed_tasks(self) -> DataFrame:
        return tasks.parsed_tasks(self.raw("run_tasks"))

    @cached_property
    def classified_tasks(self) -> DataFrame:
        return tasks.classify_tasks(self.parsed_tasks)

    @cached_property
    def billable_tasks(self) -> DataFrame:
        return tasks.billable_tasks(self.classified_tasks)

    @cached_property
    def workflow_runs(self) -> DataFrame:
        return tasks.workflow_runs(self.parsed_tasks)

    @cached_property
    def task_metadata(self) -> DataFrame:
        return tasks.task_metadata(self.raw("run_tasks"))

    @cached_property
    def nth_billable_run(self) -> DataFrame:
        return tasks.nth_billable_run(self.classified_tasks, self.settings.activation_runs)

    @cached_property
    def shop_trailing_usage(self) -> DataFrame:
        return tasks.shop_trailing_usage(self.classified_tasks, self.settings)

    @cached_property
    def workflow_run_facts(self) -> DataFrame:
        return tasks.workflow_run_facts(self.raw("workflows"), self.raw("workflow_steps"), self.classified_tasks)

    # attribution ------------------------------------------------------------
    @cached_property
    def campaign_param_decode(self) -> DataFrame:
        return attribution.campaign_param_decode(self.raw("page_views"))

    @cached_property
    def referrer_channels(self) -> DataFrame:
        return attribution.referrer_channels(self.raw("page_views"))

    @cached_property
    def first_touch_attribution(self) -> DataFrame:
        return attribution.first_touch_attribution(self.raw("page_views"))

    @cached_property
    def attribution_merge(self) -> DataFrame:
        return attribution.attribution_merge(self.first_touch_attribution, self.raw("app_lifecycle"))

    @cached_property
    def acquisition_journeys(self) -> DataFrame:
        return attribution.acquisition_journeys(self.raw("page_views"), self.settings)

    @cached_property
    def campaign_performance(self) -> DataFrame:
        return attribution.campaign_performance(self.attribution_merge, self.nth_billable_run, self.customer_ltv)

    # revenue ----------------------------------------------------------------
    @cached_property
    def partner_payout_import(self) -> DataFrame:
        return revenue.partner_payout_import(self.raw("partner_payouts"))

    @cached_property
    def customer_ltv(self) -> DataFrame:
        return revenue.customer_ltv(self.partner_payout_import, self.settings)

    @cached_property
    def daily_revenue_ledger(self) -> DataFrame:
        return revenue.daily_revenue_ledger(
            self.raw("shop_installs"), self.raw("usage_charges"), self.raw("special_accounts"), self.settings
        )

    @cached_property
    def last_month_ledger(self) -> DataFrame:
        return revenue.last_month_ledger(
            self.raw("shop_installs"), self.raw("usage_charges"), self.raw("special_accounts"), self.settings
        )

    @cached_property
    def arr_run_rate(self) -> DataFrame:
        return revenue.arr_run_rate(
            self.raw("shop_installs"), self.raw("usage_charges"), self.raw("special_accounts"), self.settings
        )

    @cached_property
    def install_spans(self) -> DataFrame:
        return revenue.install_spans(self.raw("app_lifecycle"), self.settings)

    @cached_property
    def churn_counts(self) -> DataFrame:
        return revenue.churn_counts(self.install_spans, self.raw("shop_installs"), self.settings)

    # products ---------------------------------------------------------------
    @cached_property
    def apps_used_cleanup(self) -> DataFrame:
        return products.apps_used_cleanup(self.raw("user_profiles"))

    @cached_property
    def product_ownership(self) -> DataFrame:
        return products.product_ownership(self.latest_profiles)

    @cached_property
    def lead_qualification(self) -> DataFrame:
        return products.lead_qualification(staging.rated_profiles(self.latest_profiles, self.currency_rates))

    @cached_property
    def sibling_app_facts(self) -> DataFrame:
        return products.sibling_app_facts(self.stg_profiles, self.customer_ltv, self.staff)

    @cached_property
    def product_installs(self) -> DataFrame:
        return products.product_installs(self.raw("shop_installs"), self.staff, self.settings)

    @cached_property
    def event_phase(self) -> DataFrame:
        return products.event_phase(self.raw("product_events"), self.raw("user_profiles"), self.settings)

    @cached_property
    def billing_detail(self) -> DataFrame:
        return products.billing_detail(self.raw("shop_installs"), self.staff)

    # reports ----------------------------------------------------------------
    @cached_property
    def billing_plan_usage(self) -> DataFrame:
        return reports.billing_plan_usage(self.staged_shops, self.settings)

    @cached_property
    def shop_account_card(self) -> DataFrame:
        return reports.shop_account_card(self.staged_shops, self.raw("user_profiles"), self.workflows_full)

    @cached_property
    def workflow_run_report(self) -> DataFrame:
        return reports.workflow_run_report(self.stg_workflows, self.parsed_tasks, self.settings)

    @cached_property
    def revenue_movements(self) -> DataFrame:
        return reports.revenue_movements(self.partner_payout_import, self.settings)

    @cached_property
    def install_cohort_retention(self) -> DataFrame:
        return reports.install_cohort_retention(self.stg_shops, self.raw("product_events"), self.settings)

    @cached_property
    def first_workflow_pairs(self) -> DataFrame:
        return reports.first_workflow_pairs(shop_features.first_workflows(self.workflows_full, self.named_steps))

    @cached_property
    def template_performance(self) -> DataFrame:
        return reports.template_performance(self.stg_workflows, self.parsed_tasks, self.settings)

    @cached_property
    def account_id_lookup(self) -> DataFrame:
        return joins.id_lookup(self.raw("workflows"), self.raw("shop_installs"), "shop_subdomain", "install_id", "account_id")

    @cached_property
    def usage_billing_audit(self) -> DataFrame:
        return reports.usage_billing_audit(self.classified_tasks, self.raw("usage_charges"), self.entitlement_features, self.settings)

    @cached_property
    def account_timeline(self) -> DataFrame:
        tables = ("app_lifecycle", "workflows", "usage_charges", "user_profiles", "shop_installs")
        return timeline.account_timeline(*map(self.raw, tables), self.staff, self.settings)

    # quality ----------------------------------------------------------------
    @cached_property
    def key_uniqueness_audit(self) -> DataFrame:
        return quality.key_uniqueness_audit(self.raw)

    @cached_property
    def not_null_audit(self) -> DataFrame:
        return quality.not_null_audit(self.raw)

    @cached_property
    def boolean_coverage(self) -> DataFrame:
        return quality.boolean_coverage(self.raw)

    @cached_property
    def charge_relationships(self) -> DataFrame:
        return quality.charge_relationships(self.raw("usage_charges"), self.stg_shops)

    @cached_property
    def staged_row_floor(self) -> DataFrame:
        return quality.staged_row_floor(self.stg_shops, self.settings.staged_shop_floor)

    @cached_property
    def orphan_step_percent(self) -> DataFrame:
        return quality.orphan_step_percent(self.raw("workflow_steps"), self.raw("workflows"))

    @cached_property
    def source_freshness(self) -> DataFrame:
        return quality.source_freshness(self.raw, self.settings)

    def model_tables(self) -> dict[str, DataFrame]:
        return {
            "currency_rates": self.currency_rates,
            "stg_shops": self.stg_shops,
            "stg_workflows": self.stg_workflows,
            "stg_billing_accounts": self.stg_billing_accounts,
            "stg_entitlements": self.stg_entitlements,
            "mart_charges": self.mart_charges,
            "mart_workflows": self.mart_workflows,
            "mart_workflow_steps": self.mart_workflow_steps,
            "mart_shops": self.mart_shops,
        }

    @cached_property
    def quality_suite(self) -> DataFrame:
        return quality.quality_suite(self.model_tables(), self.settings.staged_shop_floor)

    @cached_property
    def declared_rule_checks(self) -> DataFrame:
        tested = ("stg_billing_accounts", "stg_shops", "mart_workflows", "currency_rates", "stg_profiles")
        return quality.declared_rule_checks({t: getattr(self, t) for t in tested}, self.lead_qualification)

    @cached_property
    def workflow_soft_delete_split(self) -> DataFrame:
        return staging.workflow_soft_delete_split(self.raw("workflows"))

    @cached_property
    def shop_install_dates(self) -> DataFrame:
        return shop_features.shop_install_dates(self.install_dates)

    @cached_property
    def uninstall_resolution(self) -> DataFrame:
        return shop_features.uninstall_resolution(self.stg_shops)

    # facts and discovery ----------------------------------------------------
    @cached_property
    def shop_activity(self) -> DataFrame:
        return facts.shop_activity(
            self.raw("shop_installs"),
            self.staff,
            self.raw("workflows"),
            self.shop_trailing_usage,
            self.nth_billable_run,
            self.settings,
        )

    @cached_property
    def merchant_facts(self) -> DataFrame:
        return facts.merchant_facts(
            self.shop_activity,
            self.raw("usage_charges"),
            self.classified_tasks,
            self.customer_ltv,
            self.attribution_merge,
            self.settings,
        )

    @cached_property
    def kpi_snapshot(self) -> DataFrame:
        return facts.kpi_snapshot(
            self.shop_activity, self.last_month_ledger, self.churn_counts, self.arr_run_rate, self.settings
        )

    @cached_property
    def json_path_discovery(self) -> DataFrame:
        return json_paths.leaf_paths(self.raw("shop_installs"), "billing")

    @cached_property
    def json_flat_columns(self) -> DataFrame:
        return json_paths.flatten(self.raw("shop_installs"), "billing", ["install_id"])

    @cached_property
    def source_schema_drift(self) -> DataFrame:
        return schema_drift(self.src)

    @cached_property
    def approx_daily_active_shops(self) -> DataFrame:
        return activity.approx_daily_active_shops(self.raw("product_events"), self.settings)

    @cached_property
    def date_spine(self) -> DataFrame:
        return staging.date_spine(self.raw("shop_installs"), self.settings)
