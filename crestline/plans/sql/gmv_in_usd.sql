-- uses: stg_shops, _staged_installs, currency_rates
SELECT s.shop_subdomain, s.currency,
       TRY_CAST(json_extract_string(s.analytics, '$.orders.gmv') AS DOUBLE) * r.rate AS gmv_usd,
       TRY_CAST(json_extract_string(s.analytics, '$.initial.orders_gmv') AS DOUBLE) * r.rate AS initial_gmv_usd,
       r.rate IS NULL AS currency_not_supported
FROM _staged_installs s LEFT JOIN currency_rates r ON s.currency = r.currency
