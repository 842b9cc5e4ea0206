-- One current row per shop from install documents and custom contracts.
WITH eligible AS (
    SELECT i.*, CASE WHEN json_valid(shopify) THEN json_extract_string(shopify, '$.plan_name') END AS plan_name
    FROM shop_installs i
    WHERE is_deleted = FALSE
      AND provider <> 'sandbox_proxy'
      AND status NOT IN ('banned')
      AND created_at < TIMESTAMP '2026-07-01 00:00:00'
      AND (CASE WHEN json_valid(shopify) THEN json_extract_string(shopify, '$.plan_name') END)
          NOT IN ('staff', 'staff_business', 'shopify_alumni')
),
contracts AS (SELECT shop_subdomain, first_dt, last_dt FROM special_accounts WHERE kind = 'contract'),
staff AS (SELECT shop_subdomain FROM special_accounts WHERE kind = 'staff'),
install_dates AS (
    SELECT shop_subdomain, min(t) AS first_installed_at_utc, max(t) AS latest_installed_at_utc
    FROM (
        SELECT shop_subdomain, created_at AS t FROM eligible
        UNION ALL
        SELECT shop_subdomain, CAST(first_dt AS TIMESTAMP) FROM contracts
    ) p
    GROUP BY shop_subdomain
),
latest AS (
    SELECT shop_subdomain, install_id, status, plan_name
    FROM eligible
    WHERE shop_subdomain NOT IN (SELECT shop_subdomain FROM staff)
      AND plan_name NOT IN ('affiliate', 'partner_test', 'plus_partner_sandbox')
    QUALIFY row_number() OVER (PARTITION BY shop_subdomain ORDER BY created_at DESC, install_id DESC) = 1
),
shop_rows AS (
    SELECT coalesce(l.shop_subdomain, c.shop_subdomain) AS shop_subdomain, l.install_id,
           CASE WHEN l.install_id IS NULL THEN 'custom app' ELSE l.status END AS status,
           CASE WHEN c.shop_subdomain IS NOT NULL THEN 'none (custom app)' ELSE l.plan_name END AS shopify_plan_name,
           c.shop_subdomain IS NOT NULL AS is_custom_app
    FROM latest l FULL OUTER JOIN contracts c ON l.shop_subdomain = c.shop_subdomain
),
uninstalls AS (
    SELECT shop_subdomain, max(u) AS u
    FROM (
        SELECT id AS shop_subdomain, apps_core_uninstalledat AS u FROM user_profiles
        UNION ALL
        SELECT shop_subdomain, CAST(last_dt AS TIMESTAMP) FROM contracts
    ) p
    GROUP BY shop_subdomain
),
dated AS (
    SELECT r.*, d.first_installed_at_utc, d.latest_installed_at_utc,
           timezone('America/Los_Angeles', timezone('UTC', d.first_installed_at_utc)) AS first_installed_at_pt,
           timezone('America/Los_Angeles', timezone('UTC', d.latest_installed_at_utc)) AS latest_installed_at_pt,
           CASE WHEN r.install_id IS NOT NULL AND r.status <> 'active' THEN u.u END AS uninstalled_at_pt
    FROM shop_rows r
    LEFT JOIN install_dates d ON r.shop_subdomain = d.shop_subdomain
    LEFT JOIN uninstalls u ON r.shop_subdomain = u.shop_subdomain
)
SELECT shop_subdomain, install_id, status, shopify_plan_name, first_installed_at_utc, latest_installed_at_utc,
       first_installed_at_pt, CAST(first_installed_at_pt AS DATE) AS first_installed_on_pt, latest_installed_at_pt,
       CAST(date_trunc('week', first_installed_at_pt) AS DATE) AS cohort_week,
       CAST(date_trunc('month', first_installed_at_pt) AS DATE) AS cohort_month,
       uninstalled_at_pt,
       CAST(date_diff('minute', date_trunc('minute', latest_installed_at_pt), date_trunc('minute', uninstalled_at_pt)) AS BIGINT)
           AS minutes_until_uninstall,
       is_custom_app,
       coalesce(shopify_plan_name IN ('frozen', 'fraudulent', 'paused', 'dormant', 'cancelled'), FALSE)
           AS is_shopify_zombie_plan
FROM dated
