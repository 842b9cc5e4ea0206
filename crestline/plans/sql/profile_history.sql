-- uses: _canonical_apps
WITH v AS (
    SELECT p.id, p.updatedat, p.shopify_planname AS plan_name, p.analytics_currency AS currency, a.apps_used
    FROM user_profiles p JOIN (SELECT DISTINCT * FROM _canonical_apps) a USING (profile_row_id)
    WHERE p.updatedat < TIMESTAMP '2026-07-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY p.id, p.updatedat ORDER BY p.profile_row_id DESC) = 1
),
c AS (
    SELECT * FROM v
    WINDOW w AS (PARTITION BY id ORDER BY updatedat)
    QUALIFY row_number() OVER w = 1 OR plan_name IS DISTINCT FROM lag(plan_name) OVER w
         OR currency IS DISTINCT FROM lag(currency) OVER w OR apps_used IS DISTINCT FROM lag(apps_used) OVER w
)
SELECT id AS shop_subdomain, updatedat AS valid_from, lead(updatedat) OVER (PARTITION BY id ORDER BY updatedat) AS valid_to,
       lead(updatedat) OVER (PARTITION BY id ORDER BY updatedat) IS NULL AS is_current, plan_name, currency, apps_used
FROM c
