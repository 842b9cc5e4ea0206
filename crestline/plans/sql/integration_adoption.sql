-- uses: stg_shops, stg_workflows, stg_workflow_steps
WITH used AS (
    SELECT DISTINCT w.shop_subdomain, st.integration_app, st.is_pro_app
    FROM stg_workflow_steps st JOIN stg_workflows w ON w.workflow_id = st.workflow_id
    WHERE w.is_enabled = TRUE AND w.is_deleted = FALSE
),
per AS (
    SELECT shop_subdomain, count(DISTINCT integration_app) AS n,
           count(DISTINCT integration_app) FILTER (WHERE is_pro_app) AS p,
           string_agg(DISTINCT integration_app, ',' ORDER BY integration_app) AS l
    FROM used GROUP BY 1
)
SELECT s.shop_subdomain, coalesce(per.n, 0) AS integrations_count, coalesce(per.p, 0) AS pro_integrations_count,
       per.l AS integration_list
FROM stg_shops s LEFT JOIN per ON per.shop_subdomain = s.shop_subdomain
