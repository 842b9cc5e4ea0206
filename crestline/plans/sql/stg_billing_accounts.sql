-- uses: stg_shops, _staged_installs
WITH b AS (
    SELECT shop_subdomain,
           json_extract_string(billing, '$.plan_name') AS plan_name,
           CAST(round(TRY_CAST(trim(json_extract_string(billing, '$.plan_price')) AS DECIMAL(38, 10)), 0) AS DECIMAL(38, 0))
               AS plan_price,
           coalesce(json_extract_string(billing, '$.plan.interval'), json_extract_string(billing, '$.plan_interval'))
               AS plan_interval,
           json_extract_string(billing, '$.plan.trial_ends') AS trial_text,
           coalesce(json_extract_string(billing, '$.method.name'), 'shopify') AS billing_method,
           coalesce(TRY_CAST(json_extract_string(billing, '$.overage.last_count') AS BIGINT), 0) AS overage_last_count,
           json_extract_string(billing, '$.plan.status') AS plan_status
    FROM _staged_installs WHERE install_id IS NOT NULL
),
q AS (
    SELECT *, CAST(plan_price AS HUGEINT) * CAST('100000000000000000000' AS HUGEINT) AS scaled,
           CASE WHEN plan_interval = 'annual' THEN 365 ELSE 30 END AS days
    FROM b
),
r AS (SELECT *, CAST((scaled * 2 + days) // (2 * days) AS VARCHAR) AS raw_digits FROM q),
p AS (SELECT *, CASE WHEN length(raw_digits) < 21 THEN lpad(raw_digits, 21, '0') ELSE raw_digits END AS digits FROM r)
SELECT shop_subdomain, plan_name, plan_price, plan_interval,
       CAST(CASE WHEN plan_price IS NOT NULL THEN
           substr(digits, 1, length(digits) - 20) || '.' || right(digits, 20)
       END AS DECIMAL(38, 20)) AS daily_plan_revenue,
       CASE WHEN regexp_full_match(trial_text, '[0-9]{1,15}') THEN make_timestamp(CAST(trial_text AS BIGINT) * 1000)
            WHEN regexp_full_match(trial_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]+(Z|[+-][0-9]{2}:?[0-9]{2})')
                THEN timezone('UTC', TRY_CAST(trial_text AS TIMESTAMPTZ))
            WHEN regexp_full_match(trial_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
                THEN TRY_CAST(trial_text AS TIMESTAMP)
       END AS trial_ends_at,
       billing_method, overage_last_count, plan_status
FROM p
