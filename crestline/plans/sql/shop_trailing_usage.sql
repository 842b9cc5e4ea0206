-- uses: billable_tasks
SELECT shop_subdomain,
       count(DISTINCT run_id) FILTER (WHERE created_at > TIMESTAMP '2026-06-01 00:00:00') AS runs_30d,
       count(DISTINCT run_id) FILTER (WHERE created_at > TIMESTAMP '2026-04-02 00:00:00') AS runs_90d,
       count(DISTINCT run_id) AS runs_total
FROM billable_tasks
WHERE is_billable AND created_at < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY shop_subdomain
