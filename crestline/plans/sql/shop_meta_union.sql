-- uses: _eligible_installs
-- compare: approximate (nested list values; compared element by element in tests)
WITH el AS (
    SELECT shop_subdomain, install_id,
           unnest(CASE WHEN json_valid(meta) AND json_type(meta) = 'ARRAY'
                       THEN from_json(meta, '[{"name": "VARCHAR", "value": "VARCHAR", "status": "VARCHAR"}]') END) AS e
    FROM _eligible_installs
),
per_install AS (SELECT shop_subdomain, install_id, e, count(*) AS n FROM el GROUP BY ALL),
per_shop AS (SELECT shop_subdomain, e, max(n) AS n FROM per_install GROUP BY ALL),
repeated AS (SELECT p.shop_subdomain, p.e FROM per_shop p, generate_series(1, p.n) g(i))
SELECT shop_subdomain,
       list(e ORDER BY e.name NULLS FIRST, e.value NULLS FIRST, e.status NULLS FIRST) AS meta
FROM repeated GROUP BY shop_subdomain
