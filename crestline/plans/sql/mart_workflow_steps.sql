-- uses: stg_shops, stg_workflows, stg_workflow_steps
SELECT workflow_step_id, workflow_id, shop_subdomain, step_type, integration_app, is_deleted, step_name,
       position_in_workflow
FROM stg_workflow_steps
WHERE shop_subdomain IS NOT NULL
