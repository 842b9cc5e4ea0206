-- uses: stg_shops, _eligible_installs
WITH m AS (
    SELECT shop_subdomain,
           unnest(CASE WHEN json_valid(meta) AND json_type(meta) = 'ARRAY'
                       THEN from_json(meta, '[{"name": "VARCHAR", "value": "VARCHAR", "status": "VARCHAR"}]') END) AS el
    FROM _eligible_installs
),
d AS (
    SELECT shop_subdomain, max(TRY_CAST(el.value AS DATE)) AS launch_session_date
    FROM m WHERE el.name = 'launchsessiondate' AND regexp_full_match(el.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    GROUP BY shop_subdomain
)
SELECT s.shop_subdomain, d.launch_session_date, d.launch_session_date IS NOT NULL AS has_launch_session
FROM stg_shops s LEFT JOIN d ON s.shop_subdomain = d.shop_subdomain
