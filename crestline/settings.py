"""Run settings and the business vocabulary the models share.

Everything that would otherwise be a magic value inside a model lives here so a
deployment can override it in one place: the run clock (`as_of`), the reporting
time zone, app and plan lists, funnel steps and thresholds.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

# Run start used when a caller does not pass one; every "now" in a model reads as_of.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)

# Reporting time zone for every *_pt column.
REPORTING_TZ = "America/Los_Angeles"

# Integrations sold as premium ("pro") apps.
PRO_APPS = (
    "sms", "email", "custom", "segment", "hubspot", "salesforce", "twilio", "odoo",
    "recharge", "recharge_legacy", "api", "webhook", "json_webhook", "quickbooks",
    "gorgias", "ftp", "image", "openai", "chatgpt", "shipstation", "airtable", "data",
    "dalle", "square", "klaviyo", "webrequest",
)

# Utility steps that do not count as real apps in an app list.
UTILITY_APPS = ("transform", "filter", "loop", "delay", "logs", "iterator")

# App-chain substrings (case-insensitive) that mark a power-user workflow.
PUC_PATTERNS = ("googlesheets", "recharge", "infiniteoptions", "tracktor", "openai", "slack")

# Platform plans of dormant or closed stores.
ZOMBIE_PLANS = ("frozen", "fraudulent", "paused", "dormant", "cancelled")

# Platform plans of internal stores, dropped before anything else.
STAFF_PLANS = ("staff", "staff_business", "shopify_alumni")

# Platform plans of partner development stores: counted for dates, never staged.
PARTNER_PLANS = ("affiliate", "partner_test", "plus_partner_sandbox")

# Install providers and statuses that never reach staging.
EXCLUDED_PROVIDERS = ("sandbox_proxy",)
EXCLUDED_STATUSES = ("banned",)

# System template whose workflows are hidden from analytics.
SYSTEM_TEMPLATE = "shopify/order/send_order_report_card_email"

# Platform plans that stop revenue in the daily ledger.
NON_PAYING_PLANS = ("frozen", "cancelled", "fraudulent")

# Sibling apps in profile order: (app name, column stem in user_profiles).
SIBLING_APPS = (
    ("core", "core"),
    ("pager", "pager"),
    ("tagger", "tagger"),
    ("bundler", "bundler"),
    ("reviews", "reviews"),
    ("upsell", "upsell"),
    ("loyalty", "loyalty"),
    ("forms", "formbuilder"),
    ("shipnote", "shipnote"),
)
MAIN_APP = "core"

# Funnel steps: (feed, action, step order, step name). Order 1 comes from the install itself.
INSTALL_STEP = (1, "Installed the App")
FUNNEL_STEPS = (
    ("flow", "create_new_workflow_action_click", 2, "Added a Step to a Workflow"),
    ("workflow", "create", 3, "Created a Workflow"),
    ("workflow", "install_template", 3, "Created a Workflow"),
    ("flow", "workflow_create", 3, "Created a Workflow"),
    ("flow", "workflow_install_template", 3, "Created a Workflow"),
    ("flow", "workflow_save", 4, "Saved a Workflow"),
    ("workflow", "test", 5, "Tested a Workflow"),
    ("workflow", "enable", 6, "Enabled a Workflow"),
    ("flow", "workflow_enable", 6, "Enabled a Workflow"),
)
ACTIVATED_STEP_NAME = "7-Activated"

# Lead qualification: GMV floor in USD and plans that qualify on their own.
MQL_GMV_USD = 3000
MQL_PLANS = ("shopify_plus", "advanced", "professional")

# GMV tiers: a shop's tier is the first bound strictly above its USD GMV.
GMV_TIER_BOUNDS = (
    100, 1000, 10000, 50000, 100000, 250000, 500000, 750000, 1e6, 2e6, 5e6,
    1e7, 2e7, 5e7, 1e8, 2e8, 5e8, 1e9,
)

# Store age at install: (upper bound in days, inclusive, label); the first row is "exactly 0".
AGE_BUCKETS = (
    (0, "1-First Day"),
    (7, "2-First Week (Day 2-7)"),
    (31, "3-First Month (After First Week)"),
    (90, "4-First Quarter (After First Month)"),
    (180, "5-First Half (After First Quarter)"),
    (365, "6-First Year (After First Half)"),
    (547, "7-First 18 Months (After First Year)"),
    (730, "8-First 2 Years (After 18 Months)"),
)
AGE_BUCKET_ELSE = "9-2nd Year+"

# Referrer hosts by acquisition channel.
SEARCH_HOSTS = ("google", "bing", "duckduckgo")
APP_STORE_HOST = "apps.shopify.com"
IN_APP_HOST = "admin.shopify.com"

# Campaign parameters decoded from page URLs.
CAMPAIGN_PARAMS = ("utm_source", "utm_campaign", "utm_medium", "utm_content")

# Freshness limits in hours: (warn, error).
FRESHNESS_DEFAULT = (36, 48)
FRESHNESS_EVENTS = (12, 24)

# Billable runs after which a shop counts as activated.
ACTIVATION_RUNS = 50

# Months-per-year factor the run rate uses on 30 days of revenue.
ARR_FACTOR = 12.167

# Minimum staged shops at full size.
STAGED_SHOP_FLOOR = 4000


@dataclasses.dataclass(frozen=True)
class Settings:
    """Per-run parameters. `as_of` replaces every clock read so reruns are reproducible."""

    as_of: dt.datetime = DEFAULT_AS_OF
    tz: str = REPORTING_TZ
    staged_shop_floor: int = STAGED_SHOP_FLOOR
    activation_runs: int = ACTIVATION_RUNS
    # Deep link to a shop with one `{}` for its subdomain; the mart adds `shop_link` when set.
    shop_link_template: str | None = None

    def with_as_of(self, as_of: dt.datetime) -> "Settings":
        return dataclasses.replace(self, as_of=as_of)
