SELECT 'shop_installs' AS table_name, install_id AS key_value, count(*) AS occurrences FROM shop_installs
WHERE install_id IS NOT NULL GROUP BY install_id HAVING count(*) > 1
UNION ALL SELECT 'workflows', workflow_id, count(*) FROM workflows WHERE workflow_id IS NOT NULL GROUP BY workflow_id HAVING count(*) > 1
UNION ALL SELECT 'workflow_steps', step_id, count(*) FROM workflow_steps WHERE step_id IS NOT NULL GROUP BY step_id HAVING count(*) > 1
UNION ALL SELECT 'run_tasks', task_id, count(*) FROM run_tasks WHERE task_id IS NOT NULL GROUP BY task_id HAVING count(*) > 1
UNION ALL SELECT 'usage_charges', charge_id, count(*) FROM usage_charges WHERE charge_id IS NOT NULL GROUP BY charge_id HAVING count(*) > 1
UNION ALL SELECT 'product_events', event_id, count(*) FROM product_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'page_views', message_id, count(*) FROM page_views WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1
UNION ALL SELECT 'app_lifecycle', event_id, count(*) FROM app_lifecycle WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
