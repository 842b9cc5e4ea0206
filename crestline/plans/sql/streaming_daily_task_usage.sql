-- uses: billable_tasks
SELECT shop_subdomain, CAST(created_at AS DATE) AS day,
       count(DISTINCT run_id) FILTER (WHERE is_billable) AS billable_runs, count(DISTINCT task_id) AS tasks
FROM billable_tasks GROUP BY 1, 2
