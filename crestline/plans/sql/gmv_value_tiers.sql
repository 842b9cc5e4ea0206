-- uses: stg_shops, _staged_installs, currency_rates, gmv_in_usd
SELECT shop_subdomain, gmv_usd,
       CASE WHEN gmv_usd < 100 THEN 100.0 WHEN gmv_usd < 1000 THEN 1000.0 WHEN gmv_usd < 10000 THEN 10000.0
            WHEN gmv_usd < 50000 THEN 50000.0 WHEN gmv_usd < 100000 THEN 100000.0 WHEN gmv_usd < 250000 THEN 250000.0
            WHEN gmv_usd < 500000 THEN 500000.0 WHEN gmv_usd < 750000 THEN 750000.0 WHEN gmv_usd < 1e6 THEN 1e6
            WHEN gmv_usd < 2e6 THEN 2e6 WHEN gmv_usd < 5e6 THEN 5e6 WHEN gmv_usd < 1e7 THEN 1e7
            WHEN gmv_usd < 2e7 THEN 2e7 WHEN gmv_usd < 5e7 THEN 5e7 WHEN gmv_usd < 1e8 THEN 1e8
            WHEN gmv_usd < 2e8 THEN 2e8 WHEN gmv_usd < 5e8 THEN 5e8 WHEN gmv_usd < 1e9 THEN 1e9 END::DOUBLE AS gmv_tier
FROM gmv_in_usd
