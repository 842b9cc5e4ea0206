-- uses: stg_shops, stg_workflows, stg_workflow_steps, mart_workflows, first_workflow_profile
WITH live AS (SELECT * FROM stg_workflow_steps WHERE NOT is_deleted),
input_end AS (SELECT * FROM live WHERE step_type = 'input' QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY position_in_workflow DESC) = 1),
output_end AS (SELECT * FROM live WHERE step_type = 'output' QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY position_in_workflow DESC) = 1)
SELECT f.shop_subdomain, f.workflow_id, a.integration_app || ' - ' || b.integration_app AS app_pair,
       a.step_key || ' - ' || b.step_key AS key_pair, a.step_name || ' - ' || b.step_name AS name_pair
FROM first_workflow_profile f
LEFT JOIN input_end a ON a.workflow_id = f.workflow_id LEFT JOIN output_end b ON b.workflow_id = f.workflow_id
