-- uses: stg_shops, stg_workflows, stg_workflow_steps
WITH live AS (SELECT * FROM stg_workflow_steps WHERE NOT is_deleted),
dead AS (SELECT * FROM stg_workflow_steps WHERE is_deleted),
chains AS (
    SELECT workflow_id,
           string_agg(integration_app, ' • ' ORDER BY step_type, position_in_workflow) AS app_chain,
           string_agg(step_name, ' • ' ORDER BY step_type, position_in_workflow) AS step_chain,
           coalesce(string_agg(description, ' • ' ORDER BY step_type, position_in_workflow), '') AS step_descriptions,
           count(*) AS step_count,
           coalesce(bool_or(is_pro_app), FALSE) AS has_pro_app,
           arg_min(integration_app, workflow_step_id) FILTER (WHERE step_type = 'input') AS trigger_app,
           arg_min(step_name, workflow_step_id) FILTER (WHERE step_type = 'input') AS trigger_step_name,
           arg_max(integration_app, workflow_step_id) FILTER (WHERE step_type = 'output') AS destination_app,
           arg_max(step_name, workflow_step_id) FILTER (WHERE step_type = 'output') AS destination_step_name
    FROM live GROUP BY workflow_id
),
dead_chains AS (
    SELECT workflow_id,
           string_agg(integration_app, ' • ' ORDER BY step_type, position_in_workflow) AS d_app,
           string_agg(integration_app || ' → ' || step_name, ' • ' ORDER BY step_type, position_in_workflow) AS d_step,
           count(*) AS deleted_step_count
    FROM dead GROUP BY workflow_id
)
SELECT w.workflow_id, w.shop_subdomain, coalesce(c.has_pro_app, FALSE) AS has_pro_app,
       CAST(coalesce(c.step_count, 0) AS BIGINT) AS step_count,
       CAST(coalesce(d.deleted_step_count, 0) AS BIGINT) AS deleted_step_count,
       CAST(coalesce(c.step_count, 0) + coalesce(d.deleted_step_count, 0) AS BIGINT) AS step_count_with_deleted,
       c.app_chain, c.step_chain,
       coalesce(c.app_chain, d.d_app) AS app_chain_with_deleted,
       coalesce(c.step_chain, d.d_step) AS step_chain_with_deleted,
       c.step_descriptions, c.trigger_app, c.trigger_step_name, c.destination_app, c.destination_step_name,
       c.trigger_app || ' - ' || c.destination_app AS source_destination_pair,
       coalesce(w.template_name IS NOT NULL AND w.template_name <> '', FALSE) AS is_from_template,
       coalesce(lower(c.app_chain) LIKE '%googlesheets%' OR lower(c.app_chain) LIKE '%recharge%'
                OR lower(c.app_chain) LIKE '%infiniteoptions%' OR lower(c.app_chain) LIKE '%tracktor%'
                OR lower(c.app_chain) LIKE '%openai%' OR lower(c.app_chain) LIKE '%slack%', FALSE) AS is_puc
FROM stg_workflows w
LEFT JOIN chains c ON w.workflow_id = c.workflow_id
LEFT JOIN dead_chains d ON w.workflow_id = d.workflow_id
