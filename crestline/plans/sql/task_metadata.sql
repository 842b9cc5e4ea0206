WITH m AS (
    SELECT task_id, shop_subdomain, status, created_at, metadata, json_valid(metadata) AS ok FROM run_tasks
)
SELECT row_number() OVER (ORDER BY created_at, task_id, metadata) AS row_id, task_id, shop_subdomain, status, created_at,
       CASE WHEN ok THEN json_extract_string(metadata, '$.trigger.step_type') END AS step_type,
       CASE WHEN ok THEN json_extract_string(metadata, '$.unbillable_reason') END AS unbillable_reason,
       CASE WHEN ok THEN json_extract_string(metadata, '$.parents[0].task_id') END AS parent_task_id,
       CASE WHEN ok THEN json_extract_string(metadata, '$.automation._id') END AS workflow_id,
       CASE WHEN ok THEN json_extract_string(metadata, '$.child_fails') END AS child_fails,
       CASE WHEN ok THEN json_extract_string(metadata, '$.is_executed') END AS is_executed,
       CASE WHEN ok THEN json_extract_string(metadata, '$.attempt') END AS attempt
FROM m
