-- uses: install_spans
WITH churned AS (
    SELECT * FROM install_spans
    WHERE uninstalled_at >= TIMESTAMP '2026-06-24 00:00:00' AND uninstalled_at < TIMESTAMP '2026-07-01 00:00:00'
),
paid AS (
    SELECT DISTINCT shop_subdomain, date_trunc('minute', created_at) AS m
    FROM shop_installs
    WHERE trim(json_extract_string(billing, '$.plan_price')) <> ''
      AND TRY_CAST(trim(json_extract_string(billing, '$.plan_price')) AS DOUBLE) > 0
)
SELECT count(*) AS churned_users,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM paid p WHERE p.shop_subdomain = c.shop_subdomain
                                       AND p.m = date_trunc('minute', c.installed_at))) AS churned_customers
FROM churned c
