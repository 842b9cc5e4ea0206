-- uses: stg_shops, stg_workflows, stg_workflow_steps, mart_workflows
WITH f AS (
    SELECT m.*, s.created_at_pt FROM mart_workflows m JOIN stg_workflows s ON s.workflow_id = m.workflow_id
    WHERE s.is_deleted = FALSE AND m.step_count > 1
    QUALIFY row_number() OVER (PARTITION BY m.shop_subdomain ORDER BY s.created_at_pt, m.workflow_id) = 1
),
e AS (
    SELECT workflow_id,
           arg_max(integration_app, position_in_workflow) FILTER (WHERE step_type = 'input') AS first_trigger_app,
           arg_max(integration_app, position_in_workflow) FILTER (WHERE step_type = 'output') AS first_destination_app
    FROM stg_workflow_steps WHERE NOT is_deleted GROUP BY 1
)
SELECT f.shop_subdomain, f.workflow_id, f.created_at_pt AS first_created_at_pt, e.first_trigger_app,
       e.first_destination_app, f.app_chain AS first_app_chain, f.step_chain AS first_step_chain,
       f.source_destination_pair AS first_source_destination_pair
FROM f LEFT JOIN e ON e.workflow_id = f.workflow_id
