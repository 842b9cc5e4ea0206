WITH n AS (
    SELECT 'shop_installs' AS source, max(loaded_at) AS newest, 36 AS warn, 48 AS err FROM shop_installs
    UNION ALL SELECT 'workflows', max(loaded_at), 36, 48 FROM workflows
    UNION ALL SELECT 'workflow_steps', max(loaded_at), 36, 48 FROM workflow_steps
    UNION ALL SELECT 'product_events', max(received_at), 12, 24 FROM product_events
    UNION ALL SELECT 'user_profiles', max(received_at), 36, 48 FROM user_profiles
)
SELECT source, newest, CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(newest)) / 3600000000.0) AS BIGINT) AS age_hours,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(newest)) / 3600000000.0) >= err THEN 'error'
            WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(newest)) / 3600000000.0) >= warn THEN 'warn'
            ELSE 'pass' END AS status
FROM n
