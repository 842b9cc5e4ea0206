-- uses: stg_shops, _staged_installs
WITH e AS (
    SELECT shop_subdomain,
           unnest(CASE WHEN json_valid(entitlements) AND json_type(entitlements) = 'ARRAY'
                       THEN from_json(entitlements, '[{"name": "VARCHAR", "value": "VARCHAR", "status": "VARCHAR"}]') END)
               AS el
    FROM _staged_installs WHERE install_id IS NOT NULL
)
SELECT shop_subdomain, el.name AS attribute_name, el.value AS attribute_value, el.status AS attribute_status FROM e
