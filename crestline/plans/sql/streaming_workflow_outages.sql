-- uses: workflow_runs
WITH r AS (
    SELECT workflow_id, task_id, shop_subdomain, created_at, coalesce(is_failed, FALSE) AS bad
    FROM workflow_runs WHERE is_executed AND workflow_id IS NOT NULL AND unbillable_reason IS DISTINCT FROM 'test'
),
n AS (
    SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY workflow_id, bad ORDER BY created_at, task_id) AS series,
           min(created_at) FILTER (NOT bad) OVER (PARTITION BY workflow_id ORDER BY created_at, task_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM r WINDOW w AS (PARTITION BY workflow_id ORDER BY created_at, task_id)
)
SELECT arg_min(task_id, (created_at, task_id)) AS first_task_id, workflow_id, arg_min(shop_subdomain, (created_at, task_id)) AS shop_subdomain,
       min(created_at) AS started_at, max(created_at) AS last_failed_at, count(*) AS failed_runs, any_value(recovered_at) AS recovered_at
FROM n WHERE bad GROUP BY workflow_id, series HAVING count(*) >= 3
