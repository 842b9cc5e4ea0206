-- uses: stg_workflows, workflow_run_report
WITH r AS (SELECT DISTINCT workflow_id, run_count, run_success_count, first_successful_run_at_pt FROM workflow_run_report)
SELECT template_name, count(*) AS workflows_count, count(DISTINCT w.shop_subdomain) AS shops_count,
       count(*) FILTER (is_enabled AND NOT is_deleted) AS enabled_workflows_count,
       count(*) FILTER (run_success_count > 0) AS successful_workflows_count,
       CASE WHEN sum(run_count) > 0 THEN CAST(100 * sum(run_success_count) AS DOUBLE) / sum(run_count) END AS run_success_percent,
       avg(date_diff('day', CAST(created_at_pt AS DATE), CAST(first_successful_run_at_pt AS DATE))) FILTER (run_success_count > 0)
           AS avg_days_to_success
FROM stg_workflows w JOIN r ON r.workflow_id = w.workflow_id
GROUP BY 1
