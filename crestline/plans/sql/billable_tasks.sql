WITH t AS (
    SELECT * FROM run_tasks QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY created_at) = 1
),
m AS (
    SELECT task_id, shop_subdomain, created_at, status,
           CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.trigger.step_type') END AS step_type,
           CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.unbillable_reason') END AS reason,
           CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.parents[0].task_id') END AS parent,
           CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.automation._id') END AS workflow_id
    FROM t
)
SELECT task_id, shop_subdomain, created_at,
       coalesce(step_type = 'input' AND reason IS NULL AND status IS NOT NULL AND status NOT IN ('ready', 'skip'), FALSE)
           AS is_billable,
       coalesce(parent, task_id) AS run_id
FROM m
