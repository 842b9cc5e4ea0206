WITH t AS (
    SELECT * FROM run_tasks QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY created_at) = 1
),
m AS (
    SELECT task_id, shop_subdomain, created_at, status,
           CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.trigger.step_type') END AS step_type,
           CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.automation._id') END AS workflow_id,
           CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.is_executed') END AS is_executed,
           CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.unbillable_reason') END AS unbillable_reason,
           CASE WHEN json_valid(metadata) THEN TRY_CAST(json_extract_string(metadata, '$.child_fails') AS BIGINT) END AS child_fails
    FROM t
)
SELECT task_id, shop_subdomain, workflow_id, created_at, TRY_CAST(is_executed AS BOOLEAN) AS is_executed, unbillable_reason,
       child_fails, coalesce(status = 'fail', FALSE) OR coalesce(child_fails > 0, FALSE) AS is_failed
FROM m
WHERE step_type = 'input'
