"""Every job runs on the small tables with NULLs, repeated rows and repeated keys, and keeps
its key unique."""

import os

import pytest

from crestline import jobs

KEYS = {
    "stg_shops": ["shop_subdomain"], "stg_billing_accounts": ["shop_subdomain"], "stg_workflows": ["workflow_id"],
    "stg_workflow_steps": ["workflow_step_id"], "stg_profiles": ["user_key"], "currency_rates": ["currency"],
    "mart_charges": ["charge_id"], "mart_workflow_steps": ["workflow_step_id"], "mart_workflows": ["workflow_id"],
    "mart_shops": ["shop_subdomain"], "shop_install_dates": ["shop_subdomain"], "shop_meta_union": ["shop_subdomain"],
    "uninstall_resolution": ["shop_subdomain"], "launch_sessions": ["shop_subdomain"],
    "shop_activation": ["shop_subdomain"], "entitlement_features": ["shop_subdomain"], "gmv_in_usd": ["shop_subdomain"],
    "gmv_cohort_benchmark": ["shop_subdomain"], "gmv_value_tiers": ["shop_subdomain"],
    "shop_age_buckets": ["shop_subdomain"], "shop_workflow_usage": ["shop_subdomain"],
    "integration_adoption": ["shop_subdomain"], "first_workflow_profile": ["shop_subdomain"],
    "virtual_plan": ["shop_subdomain"], "funnel_progress": ["shop_subdomain"],
    "funnel_cohort_summary": ["cohort_week", "max_funnel_step"], "billable_tasks": ["task_id"],
    "workflow_runs": ["task_id"], "task_metadata": ["row_id"], "nth_billable_run": ["shop_subdomain"],
    "shop_trailing_usage": ["shop_subdomain"], "workflow_run_facts": ["workflow_id"],
    "campaign_param_decode": ["message_id"], "referrer_channels": ["message_id"],
    "first_touch_attribution": ["user_id"], "attribution_merge": ["shop_subdomain"],
    "customer_ltv": ["shop_subdomain"], "daily_revenue_ledger": ["dt", "shop_subdomain"],
    "install_spans": ["event_id"], "apps_used_cleanup": ["profile_row_id"], "product_ownership": ["user_key"],
    "lead_qualification": ["user_key"], "sibling_app_facts": ["user_key"], "product_installs": ["install_id"],
    "billing_detail": ["install_id"], "key_uniqueness_audit": ["table_name", "key_value"],
    "not_null_audit": ["table_name", "column_name"], "boolean_coverage": ["table_name", "column_name"],
    "charge_relationships": ["charge_id"], "source_freshness": ["source"],
    "workflow_soft_delete_split": ["shop_subdomain"], "json_path_discovery": ["path"],
    "approx_daily_active_shops": ["day_pt"], "merchant_facts": ["shop_subdomain"], "date_spine": ["date_day"],
    "streaming_event_ingest": ["event_id"], "streaming_funnel_progress": ["user_id", "feed", "action"],
    "streaming_daily_task_usage": ["shop_subdomain", "day"], "replicated_upsert": ["install_id"],
    "json_flat_columns": ["install_id"], "source_schema_drift": ["table_name", "column_name"], "seed_load": ["line_id"],
    "source_test_gate": ["table_name", "column_name", "rule"], "recorded_shop_usage": ["shop_subdomain"],
    "billing_plan_usage": ["shop_subdomain"], "shop_account_card": ["shop_subdomain"], "workflow_run_report": ["workflow_id"],
    "revenue_movements": ["month"], "install_cohort_retention": ["cohort_month", "months_since_install"], "first_workflow_pairs": ["shop_subdomain"],
    "streaming_nth_run": ["shop_subdomain"], "snapshot_history": ["snapshot_date"],
    "account_id_lookup": ["shop_subdomain"], "crm_accounts": ["shop_subdomain"],
    "account_timeline": ["shop_subdomain", "position"], "acquisition_journeys": ["user_id"], "campaign_performance": ["source", "campaign"],
    "declared_rule_checks": ["table_name", "column_name", "rule"], "profile_history": ["shop_subdomain", "valid_from"],
    "streaming_workflow_outages": ["first_task_id"], "template_performance": ["template_name"], "usage_billing_audit": ["shop_subdomain", "month"],
}
SINGLE_ROW = ("arr_run_rate", "churn_counts", "staged_row_floor", "orphan_step_percent", "kpi_snapshot")


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", sorted(KEYS))
def test_key_is_unique_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    keys = KEYS[name]
    total = df.count()
    distinct = df.select(*keys).distinct().count()
    assert total == distinct, f"{name}: {total} rows but {distinct} distinct keys"


@pytest.mark.parametrize("name", SINGLE_ROW)
def test_single_row_reports(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).count() == 1
