-- uses: _revenue_ledger_days
SELECT dt, shop_subdomain, daily_plan_revenue, daily_usage_revenue, inc_amount
FROM _revenue_ledger_days WHERE dt = DATE '2026-06-30'
