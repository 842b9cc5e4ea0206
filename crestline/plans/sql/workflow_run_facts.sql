-- uses: billable_tasks
WITH t AS (
    SELECT * FROM run_tasks QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY created_at) = 1
),
b AS (
    SELECT bt.*, t.status,
           CASE WHEN json_valid(t.metadata) THEN json_extract_string(t.metadata, '$.automation._id') END AS workflow_id
    FROM billable_tasks bt JOIN t ON t.task_id = bt.task_id WHERE bt.is_billable
),
runs AS (
    SELECT workflow_id, count(DISTINCT run_id) AS br, count(DISTINCT run_id) FILTER (WHERE status = 'success') AS sr,
           min(created_at) AS fr
    FROM b WHERE workflow_id IS NOT NULL GROUP BY 1
),
st AS (
    SELECT workflow_id, count(*) AS n,
           arg_min(app, (weight, step_id)) FILTER (WHERE weight IS NOT NULL) AS first_app,
           arg_max(app, (weight, step_id)) FILTER (WHERE weight IS NOT NULL) AS last_app
    FROM workflow_steps WHERE is_deleted = FALSE GROUP BY 1
)
SELECT w.workflow_id, w.shop_subdomain, coalesce(st.n, 0) AS step_count, st.first_app, st.last_app,
       coalesce(runs.br, 0) AS billable_runs, coalesce(runs.sr, 0) AS successful_runs, runs.fr AS first_run_at
FROM workflows w LEFT JOIN st ON st.workflow_id = w.workflow_id LEFT JOIN runs ON runs.workflow_id = w.workflow_id
WHERE w.is_deleted = FALSE
