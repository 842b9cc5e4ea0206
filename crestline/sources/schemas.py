"""Declared schemas of the raw tables.

Reading with a declared schema skips schema inference (one small job per table per query)
and fixes the columns every model may rely on. Columns that a source gained since are read by
`Sources.with_added`, and `schema_drift` reports them.
"""

from __future__ import annotations

from crestline import settings as S

_PROFILE_BASE = (
    "profile_row_id string, id string, uuid string, analytics_currency string, shopify_planname string, "
    "shopify_plandisplayname string, apps_core_meta_appsused_value string, analytics_gmv double, "
    "analytics_orders bigint, createdat timestamp_ntz, updatedat timestamp_ntz, uuid_ts timestamp_ntz, "
    "received_at timestamp_ntz, shopify_createdat timestamp_ntz, shopify_inactiveat timestamp_ntz, "
    "support_lastreplyat timestamp_ntz, apps_core_installedat timestamp_ntz, "
    "apps_core_support_reviewrequestedat timestamp_ntz, apps_core_shopify_appstorereviewat timestamp_ntz, "
    "apps_core_uninstalledat timestamp_ntz, apps_core_meta_activatedat_value timestamp_ntz"
)


def _profile_apps() -> str:
    cols = []
    for _, stem in S.SIBLING_APPS:
        cols.append(f"apps_{stem}_isactive boolean")
        if stem != "core":
            cols.append(f"apps_{stem}_installedat timestamp_ntz")
    return ", ".join(cols)


RAW_SCHEMAS = {
    "shop_installs": (
        "install_id string, shop_subdomain string, created_at timestamp_ntz, status string, provider string, "
        "shopify string, billing string, analytics string, wizard string, entitlements string, meta string, "
        "is_deleted boolean, loaded_at timestamp_ntz"
    ),
    "workflows": (
        "workflow_id string, shop_subdomain string, name string, template string, key string, description string, "
        "created_by string, enabled boolean, is_premium boolean, tags string, setup string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, is_deleted boolean, loaded_at timestamp_ntz"
    ),
    "workflow_steps": (
        "step_id string, workflow_id string, trigger_type string, app string, key string, operation_id string, "
        "entity string, action string, trigger_name string, weight int, metadata string, created_at timestamp_ntz, "
        "source_created_at timestamp_ntz, is_deleted boolean, loaded_at timestamp_ntz"
    ),
    "run_tasks": "task_id string, shop_subdomain string, status string, created_at timestamp_ntz, metadata string",
    "usage_charges": (
        "charge_id string, shop_subdomain string, subscription_id string, billed_count bigint, "
        "billed_amount double, created_at timestamp_ntz"
    ),
    "product_events": (
        "event_id string, feed string, user_id string, action string, event_ts timestamp_ntz, received_at timestamp_ntz"
    ),
    "user_profiles": _PROFILE_BASE + ", " + _profile_apps(),
    "page_views": (
        "message_id string, anonymous_id string, user_id string, page_url string, page_referrer string, "
        "campaign_source string, campaign_name string, campaign_medium string, campaign_content string, "
        "event_ts timestamp_ntz"
    ),
    "app_lifecycle": (
        "event_id string, event string, shop_subdomain string, user_id string, event_ts timestamp_ntz, "
        "utm_source string, utm_campaign string, utm_medium string, referer string"
    ),
    "partner_payouts": "shop string, charge_creation_time string, partner_sale string, charge_type string",
    "fx_rates": "base_currency_id string, quote_currency_id string, rate_date date, value double",
    "special_accounts": (
        "shop_subdomain string, kind string, daily_plan_revenue decimal(10,2), first_dt date, last_dt date"
    ),
    "lookup_lines": "line_id string, file_name string, line_no int, line string",
}
