-- uses: stg_shops, stg_workflows
WITH s AS (
    SELECT st.*, w.shop_subdomain,
           coalesce(st.operation_id, st.entity || '_' || st.action) AS op,
           row_number() OVER (PARTITION BY st.workflow_id, st.trigger_type ORDER BY st.weight ASC NULLS LAST, st.step_id)
               AS pos
    FROM workflow_steps st LEFT JOIN stg_workflows w ON st.workflow_id = w.workflow_id
    WHERE st.created_at < TIMESTAMP '2026-07-01 00:00:00'
),
named AS (SELECT s.*, app || ' - ' || coalesce(op, app) AS nm FROM s)
SELECT step_id AS workflow_step_id, workflow_id, shop_subdomain, trigger_type AS step_type, app AS integration_app,
       is_deleted, weight AS step_weight,
       CASE WHEN op LIKE 'order_%' THEN replace(op, 'order_', 'orders_') ELSE op END AS operation_id,
       CASE WHEN op LIKE 'order_%' THEN replace(nm, 'order_', 'orders_') ELSE nm END AS step_name,
       CASE WHEN is_deleted THEN 'DELETED - ' || key ELSE key END AS step_key,
       replace(replace(CASE WHEN is_deleted THEN 'DELETED - ' || trigger_name ELSE trigger_name END, 'In: ', ''), 'Out: ', '')
           AS step_custom_name,
       nullif(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.description') END, '') AS description,
       CAST(pos AS INTEGER) AS position_in_workflow,
       app IN ('sms', 'email', 'custom', 'segment', 'hubspot', 'salesforce', 'twilio', 'odoo', 'recharge',
               'recharge_legacy', 'api', 'webhook', 'json_webhook', 'quickbooks', 'gorgias', 'ftp', 'image', 'openai',
               'chatgpt', 'shipstation', 'airtable', 'data', 'dalle', 'square', 'klaviyo', 'webrequest') AS is_pro_app,
       timezone('America/Los_Angeles', timezone('UTC', created_at)) AS created_at_pt
FROM named
