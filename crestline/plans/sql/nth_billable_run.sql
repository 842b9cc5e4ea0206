-- uses: billable_tasks
WITH r AS (
    SELECT shop_subdomain, created_at,
           row_number() OVER (PARTITION BY shop_subdomain ORDER BY created_at, task_id) AS n
    FROM billable_tasks WHERE is_billable
)
SELECT shop_subdomain, max(created_at) FILTER (WHERE n = 50) AS nth_run_at, max(n) >= 50 AS is_activated
FROM r GROUP BY shop_subdomain
