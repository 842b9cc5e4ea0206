-- Ledger rows for the 30 days before the run (a fragment; the daily ledger keeps the last).
WITH latest AS (
    SELECT * FROM shop_installs WHERE created_at < TIMESTAMP '2026-07-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY shop_subdomain ORDER BY created_at DESC, install_id DESC) = 1
),
paying AS (
    SELECT shop_subdomain,
           CASE WHEN trim(json_extract_string(billing, '$.plan_price')) = '' THEN 0.0
                ELSE TRY_CAST(trim(json_extract_string(billing, '$.plan_price')) AS DOUBLE) END AS price,
           json_extract_string(billing, '$.plan_interval') AS plan_interval,
           json_extract_string(billing, '$.plan.trial_ends') AS trial_text
    FROM latest
    WHERE status = 'active'
      AND json_extract_string(shopify, '$.plan_name') NOT IN ('frozen', 'cancelled', 'fraudulent')
),
trial AS (
    SELECT *, CASE WHEN plan_interval = 'annual' THEN price / 365 ELSE price / 30 END AS daily,
           CASE WHEN regexp_full_match(trial_text, '[0-9]{1,15}') THEN make_timestamp(CAST(trial_text AS BIGINT) * 1000)
                WHEN regexp_full_match(trial_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]+(Z|[+-][0-9]{2}:?[0-9]{2})')
                    THEN timezone('UTC', TRY_CAST(trial_text AS TIMESTAMPTZ))
                WHEN regexp_full_match(trial_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
                    THEN TRY_CAST(trial_text AS TIMESTAMP) END AS trial_ends
    FROM paying
),
days AS (SELECT CAST(d AS DATE) AS dt FROM generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY) g(d)),
usage AS (
    SELECT shop_subdomain, CAST(created_at AS DATE) AS dt, sum(billed_amount) AS u FROM usage_charges
    WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00' AND created_at < TIMESTAMP '2026-07-01 00:00:00'
    GROUP BY 1, 2
),
plan_rows AS (
    SELECT d.dt, t.shop_subdomain, t.daily AS daily_plan_revenue, coalesce(u.u, 0.0) AS daily_usage_revenue,
           t.daily + coalesce(u.u, 0.0) AS inc_amount
    FROM trial t CROSS JOIN days d
    LEFT JOIN usage u ON u.shop_subdomain = t.shop_subdomain AND u.dt = d.dt
    WHERE t.trial_ends IS NULL OR t.trial_ends < CAST(d.dt AS TIMESTAMP)
)
SELECT * FROM plan_rows WHERE inc_amount > 0
UNION ALL
SELECT d.dt, c.shop_subdomain, CAST(c.daily_plan_revenue AS DOUBLE), 0.0, CAST(c.daily_plan_revenue AS DOUBLE)
FROM special_accounts c CROSS JOIN days d
WHERE c.kind = 'contract' AND c.first_dt <= d.dt AND (c.last_dt IS NULL OR c.last_dt >= d.dt)
