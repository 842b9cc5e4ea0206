-- uses: stg_shops, stg_workflows, stg_workflow_steps, mart_workflows, shop_workflow_usage
WITH m AS (
    SELECT m.shop_subdomain, max(m.step_count) AS max_steps
    FROM mart_workflows m JOIN stg_workflows s ON s.workflow_id = m.workflow_id WHERE s.is_deleted = FALSE
    GROUP BY 1
),
q AS (
    SELECT s.shop_subdomain,
           CASE WHEN coalesce(m.max_steps, 0) <= 2 THEN 1 WHEN coalesce(m.max_steps, 0) <= 4 THEN 2 ELSE 3 END AS sq,
           CASE WHEN u.is_using_pro_apps THEN 2 ELSE 1 END AS pq
    FROM stg_shops s LEFT JOIN m ON m.shop_subdomain = s.shop_subdomain
    LEFT JOIN shop_workflow_usage u ON u.shop_subdomain = s.shop_subdomain
)
SELECT shop_subdomain, CAST(sq AS INTEGER) AS step_qualifier, CAST(pq AS INTEGER) AS pro_qualifier,
       CAST(greatest(sq, pq) AS INTEGER) AS virtual_plan
FROM q
