-- uses: stg_shops, _staged_installs, stg_workflows, mart_workflows
WITH p AS (
    SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatedat DESC, profile_row_id DESC) = 1
),
w AS (
    SELECT m.shop_subdomain, max(m.step_count_with_deleted) AS steps,
           string_agg(DISTINCT m.source_destination_pair, ',' ORDER BY m.source_destination_pair) AS app_pairs
    FROM mart_workflows m JOIN stg_workflows s ON s.workflow_id = m.workflow_id WHERE s.is_deleted = FALSE GROUP BY 1
)
SELECT s.shop_subdomain, json_extract_string(s.shopify, '$.country') AS country,
       TRY_CAST(json_extract_string(s.analytics, '$.initial.orders_count') AS BIGINT) AS initial_orders_count,
       TRY_CAST(json_extract_string(s.analytics, '$.orders.count') AS BIGINT) AS orders_count,
       json_extract_string(s.analytics, '$.initial.shopify_plan_name') AS initial_plan_name,
       coalesce(json_extract_string(i.wizard, '$.builder.step') = 'complete', FALSE) AS is_wizard_completed,
       p.support_lastreplyat IS NOT NULL AS has_contacted_support,
       p.apps_core_shopify_appstorereviewat IS NOT NULL AS has_reviewed_app,
       CAST(coalesce(w.steps, 0) AS BIGINT) AS max_steps_with_deleted, w.app_pairs
FROM _staged_installs s
LEFT JOIN shop_installs i ON i.install_id = s.install_id
LEFT JOIN p ON p.id = s.shop_subdomain
LEFT JOIN w ON w.shop_subdomain = s.shop_subdomain
