"""The wide shop profile carries exactly the values of the per-shop feature jobs."""

from crestline import jobs
from crestline.plans.staging import STG_SHOPS_COLUMNS
from tests.compare import assert_same_rows

FEATURES = (
    ("stg_shops", STG_SHOPS_COLUMNS[1:]),
    ("shop_workflow_usage", ("workflows_count", "enabled_workflows_count", "templates_count", "is_using_pro_apps", "is_puc")),
    ("integration_adoption", ("integrations_count", "pro_integrations_count", "integration_list")),
    ("funnel_progress", ("max_funnel_step", "max_funnel_step_name", "max_funnel_step_achieved_at_pt", "has_a_workflow",
                         "has_saved_workflow", "has_enabled_workflow")),
    ("shop_activation", ("is_activated", "activation_date_pt", "days_to_activation", "days_from_launch_session")),
    ("launch_sessions", ("launch_session_date", "has_launch_session")),
    ("entitlement_features", ("price_per_action", "has_csm_support")),
    ("gmv_in_usd", ("gmv_usd", "initial_gmv_usd", "currency_not_supported")),
    ("gmv_cohort_benchmark", ("gmv_vs_all", "initial_gmv_vs_cohort")),
    ("gmv_value_tiers", ("gmv_tier",)),
    ("shop_age_buckets", ("age_days", "age_bucket")),
    ("virtual_plan", ("step_qualifier", "pro_qualifier", "virtual_plan")),
)


def test_mart_matches_feature_jobs(spark, sf001):
    mart = jobs.mart_shops(spark, sf001).cache()
    assert mart.count() == mart.select("shop_subdomain").distinct().count()
    for name, cols in FEATURES:
        feature = getattr(jobs, name)(spark, sf001).select("shop_subdomain", *cols)
        expected = feature.collect()
        got = mart.select("shop_subdomain", *cols).collect()
        assert_same_rows(got, expected, ["shop_subdomain", *cols])
    first = jobs.first_workflow_profile(spark, sf001).withColumnRenamed("workflow_id", "first_workflow_id")
    cols = [c for c in first.columns]
    got = mart.where("first_workflow_id IS NOT NULL").select(*cols).collect()
    assert_same_rows(got, first.collect(), cols)
