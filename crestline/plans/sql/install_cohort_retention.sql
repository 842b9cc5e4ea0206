-- uses: stg_shops
WITH seen AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('America/Los_Angeles', timezone('UTC', event_ts))) AS DATE) AS month
    FROM product_events WHERE event_ts < TIMESTAMP '2026-07-01 00:00:00'
),
grid AS (
    SELECT shop_subdomain, cohort_month, CAST(unnest(generate_series(cohort_month, DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM stg_shops WHERE cohort_month IS NOT NULL
)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since_install,
       count(*) AS cohort_shops, count(s.user_id) AS active_shops, count(s.user_id) / count(*) AS retention
FROM grid g LEFT JOIN seen s ON s.user_id = g.shop_subdomain AND s.month = g.month
GROUP BY g.cohort_month, g.month
