SELECT 'shop_installs' AS table_name, c AS column_name, n AS null_rows, t AS total_rows FROM (
    SELECT count(*) AS t, count(*) FILTER (WHERE install_id IS NULL) AS a, count(*) FILTER (WHERE shop_subdomain IS NULL) AS b,
           count(*) FILTER (WHERE created_at IS NULL) AS d FROM shop_installs
) UNPIVOT (n FOR c IN (a AS 'install_id', b AS 'shop_subdomain', d AS 'created_at'))
UNION ALL
SELECT 'workflows', c, n, t FROM (
    SELECT count(*) AS t, count(*) FILTER (WHERE workflow_id IS NULL) AS a, count(*) FILTER (WHERE shop_subdomain IS NULL) AS b
    FROM workflows
) UNPIVOT (n FOR c IN (a AS 'workflow_id', b AS 'shop_subdomain'))
UNION ALL
SELECT 'workflow_steps', c, n, t FROM (
    SELECT count(*) AS t, count(*) FILTER (WHERE step_id IS NULL) AS a, count(*) FILTER (WHERE workflow_id IS NULL) AS b
    FROM workflow_steps
) UNPIVOT (n FOR c IN (a AS 'step_id', b AS 'workflow_id'))
UNION ALL
SELECT 'run_tasks', c, n, t FROM (
    SELECT count(*) AS t, count(*) FILTER (WHERE task_id IS NULL) AS a, count(*) FILTER (WHERE created_at IS NULL) AS b
    FROM run_tasks
) UNPIVOT (n FOR c IN (a AS 'task_id', b AS 'created_at'))
UNION ALL
SELECT 'usage_charges', c, n, t FROM (
    SELECT count(*) AS t, count(*) FILTER (WHERE charge_id IS NULL) AS a, count(*) FILTER (WHERE shop_subdomain IS NULL) AS b,
           count(*) FILTER (WHERE created_at IS NULL) AS d FROM usage_charges
) UNPIVOT (n FOR c IN (a AS 'charge_id', b AS 'shop_subdomain', d AS 'created_at'))
UNION ALL
SELECT 'product_events', c, n, t FROM (
    SELECT count(*) AS t, count(*) FILTER (WHERE user_id IS NULL) AS a, count(*) FILTER (WHERE event_ts IS NULL) AS b
    FROM product_events
) UNPIVOT (n FOR c IN (a AS 'user_id', b AS 'event_ts'))
