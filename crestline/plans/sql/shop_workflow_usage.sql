-- uses: stg_shops, stg_workflows, stg_workflow_steps, mart_workflows
WITH w AS (
    SELECT m.*, s.is_enabled, s.template_name FROM mart_workflows m JOIN stg_workflows s ON s.workflow_id = m.workflow_id
    WHERE s.is_deleted = FALSE AND m.step_count > 1
)
SELECT s.shop_subdomain, count(w.workflow_id) AS workflows_count,
       count(w.workflow_id) FILTER (WHERE w.is_enabled = TRUE) AS enabled_workflows_count,
       count(DISTINCT w.template_name) FILTER (WHERE w.template_name <> '') AS templates_count,
       coalesce(bool_or(w.has_pro_app), FALSE) AS is_using_pro_apps, coalesce(bool_or(w.is_puc), FALSE) AS is_puc
FROM stg_shops s LEFT JOIN w ON w.shop_subdomain = s.shop_subdomain
GROUP BY s.shop_subdomain
