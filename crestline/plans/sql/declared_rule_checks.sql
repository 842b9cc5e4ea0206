-- uses: stg_billing_accounts, stg_shops, mart_workflows, currency_rates, stg_profiles, lead_qualification
WITH f AS (
    SELECT count(*) AS total, count(*) FILTER (shop_subdomain NOT IN (
        SELECT p.shop_subdomain FROM stg_profiles p JOIN lead_qualification q USING (user_key) WHERE q.is_pql IS NOT NULL)) AS n
    FROM stg_shops
),
r AS (
    SELECT 'stg_billing_accounts' AS table_name, 'billing_method' AS column_name, 'accepted_values' AS rule,
           count(*) FILTER (billing_method NOT IN ('shopify', 'chargebee')) AS failing_rows FROM stg_billing_accounts
    UNION ALL SELECT 'stg_billing_accounts', 'shop_subdomain', 'equal_rowcount',
           abs((SELECT count(*) FROM stg_billing_accounts) - (SELECT count(*) FROM stg_shops))
    UNION ALL SELECT 'mart_workflows', 'step_count', 'accepted_range', count(*) FILTER (step_count > 100) FROM mart_workflows
    UNION ALL SELECT 'currency_rates', 'currency', 'unique', count(*) FROM (SELECT 1 FROM currency_rates WHERE currency IS NOT NULL GROUP BY currency HAVING count(*) > 1)
    UNION ALL SELECT 'currency_rates', 'rate', 'not_null', count(*) FILTER (rate IS NULL) FROM currency_rates
    UNION ALL SELECT 'stg_profiles', 'user_key', 'unique', count(*) FROM (SELECT 1 FROM stg_profiles WHERE user_key IS NOT NULL GROUP BY user_key HAVING count(*) > 1)
    UNION ALL SELECT 'stg_shops', 'is_pql', 'not_null_share', n FROM f
)
SELECT r.*, CASE WHEN rule = 'not_null_share' THEN 10 * failing_rows <= total ELSE failing_rows = 0 END AS passed FROM r, f
