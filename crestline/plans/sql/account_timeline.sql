WITH p AS (
    SELECT DISTINCT lower(id) AS shop, support_lastreplyat AS happened_at, 'support replied' AS kind FROM user_profiles WHERE support_lastreplyat IS NOT NULL
    UNION ALL
    SELECT DISTINCT lower(id), apps_core_shopify_appstorereviewat, 'reviewed' FROM user_profiles WHERE apps_core_shopify_appstorereviewat IS NOT NULL
),
l AS (
    SELECT lower(shop_subdomain) AS shop, event_ts AS happened_at, CASE event WHEN 'app_installed' THEN 'installed' ELSE 'uninstalled' END AS kind,
           event_id AS source_id, CAST(NULL AS DOUBLE) AS amount
    FROM app_lifecycle WHERE event IN ('app_installed', 'app_uninstalled')
    UNION ALL SELECT lower(shop_subdomain), created_at, 'workflow created', workflow_id, NULL FROM workflows
    UNION ALL SELECT lower(shop_subdomain), created_at, 'charged', charge_id, billed_amount FROM usage_charges
    UNION ALL SELECT shop, happened_at, kind, NULL, NULL FROM p
)
SELECT shop AS shop_subdomain, row_number() OVER (PARTITION BY shop ORDER BY happened_at DESC, kind, source_id) AS position,
       timezone('America/Los_Angeles', timezone('UTC', happened_at)) AS happened_at_pt, kind, source_id, amount,
       (SELECT max(install_id) FROM shop_installs i WHERE lower(i.shop_subdomain) = l.shop) AS account_id
FROM l
WHERE shop NOT IN (SELECT lower(shop_subdomain) FROM special_accounts WHERE kind = 'staff')
