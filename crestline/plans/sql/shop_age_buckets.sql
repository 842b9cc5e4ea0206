-- uses: stg_shops, _staged_installs
WITH a AS (
    SELECT shop_subdomain, first_installed_at_utc,
           CASE WHEN json_valid(shopify) THEN json_extract_string(shopify, '$.created_at') END AS c
    FROM _staged_installs
),
b AS (
    SELECT shop_subdomain,
           CAST(date_diff('day',
               CAST(CASE WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]+(Z|[+-][0-9]{2}:?[0-9]{2})')
                         THEN timezone('UTC', TRY_CAST(c AS TIMESTAMPTZ))
                         WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
                         THEN TRY_CAST(c AS TIMESTAMP) END AS DATE),
               CAST(first_installed_at_utc AS DATE)) AS BIGINT) AS age_days
    FROM a
)
SELECT shop_subdomain, age_days,
       CASE WHEN age_days = 0 THEN '1-First Day' WHEN age_days <= 7 THEN '2-First Week (Day 2-7)'
            WHEN age_days <= 31 THEN '3-First Month (After First Week)'
            WHEN age_days <= 90 THEN '4-First Quarter (After First Month)'
            WHEN age_days <= 180 THEN '5-First Half (After First Quarter)'
            WHEN age_days <= 365 THEN '6-First Year (After First Half)'
            WHEN age_days <= 547 THEN '7-First 18 Months (After First Year)'
            WHEN age_days <= 730 THEN '8-First 2 Years (After 18 Months)'
            ELSE '9-2nd Year+' END AS age_bucket
FROM b
