-- uses: stg_shops, stg_workflows
WITH t AS (
    SELECT DISTINCT * FROM run_tasks WHERE created_at < TIMESTAMP '2026-07-01 00:00:00' AND json_valid(metadata)
),
m AS (
    SELECT json_extract_string(metadata, '$.automation._id') AS workflow_id, created_at AS t,
           created_at > TIMESTAMP '2026-06-01 00:00:00' AS recent,
           coalesce(json_extract_string(metadata, '$.trigger.step_type') = 'input', FALSE) AS attempt,
           coalesce(json_extract_string(metadata, '$.unbillable_reason') = 'test', FALSE) AS test,
           coalesce(status = 'success', FALSE)
               AND coalesce(TRY_CAST(json_extract_string(metadata, '$.child_fails') AS BIGINT), 0) = 0 AS ok
    FROM t WHERE TRY_CAST(json_extract_string(metadata, '$.is_executed') AS BOOLEAN)
),
c AS (
    SELECT workflow_id, count(*) FILTER (attempt AND NOT test) AS runs, count(*) FILTER (attempt AND NOT test AND ok) AS successes,
           count(*) FILTER (attempt AND test) AS tests, count(*) FILTER (attempt AND test AND ok) AS test_successes,
           min(t) FILTER (attempt AND NOT test) AS first_run, min(t) FILTER (attempt AND NOT test AND ok) AS first_ok,
           count(*) FILTER (attempt AND NOT test AND recent) AS runs_30d,
           count(*) FILTER (attempt AND NOT test AND ok AND recent) AS successes_30d, count(*) FILTER (recent) AS steps_30d
    FROM m GROUP BY 1
)
SELECT w.workflow_id, w.shop_subdomain, coalesce(runs, 0) AS run_count, coalesce(successes, 0) AS run_success_count,
       CASE WHEN runs > 0 THEN 100.0 * successes / runs END AS run_success_percent,
       coalesce(tests, 0) AS test_count, coalesce(test_successes, 0) AS test_success_count,
       timezone('America/Los_Angeles', timezone('UTC', first_run)) AS first_run_at_pt,
       timezone('America/Los_Angeles', timezone('UTC', first_ok)) AS first_successful_run_at_pt,
       coalesce(runs_30d, 0) AS run_count_30d, coalesce(successes_30d, 0) AS run_success_count_30d, coalesce(steps_30d, 0) AS step_count_30d
FROM stg_workflows w LEFT JOIN c ON c.workflow_id = w.workflow_id
