WITH c AS (
    SELECT 'shop_installs' AS table_name, 'is_deleted' AS column_name, count(DISTINCT is_deleted) AS d FROM shop_installs
    UNION ALL SELECT 'workflows', 'enabled', count(DISTINCT enabled) FROM workflows
    UNION ALL SELECT 'workflows', 'is_premium', count(DISTINCT is_premium) FROM workflows
    UNION ALL SELECT 'workflows', 'is_deleted', count(DISTINCT is_deleted) FROM workflows
    UNION ALL SELECT 'workflow_steps', 'is_deleted', count(DISTINCT is_deleted) FROM workflow_steps
)
SELECT table_name, column_name, CAST(d AS BIGINT) AS distinct_values, d = 2 AS passed FROM c
