-- uses: stg_shops, _staged_installs, stg_entitlements
SELECT s.shop_subdomain,
       max(e.attribute_value) FILTER (WHERE e.attribute_name = 'price_per_action') AS price_per_action,
       coalesce(bool_or(e.attribute_name = 'support' AND e.attribute_value = 'csm'), FALSE) AS has_csm_support
FROM stg_shops s LEFT JOIN stg_entitlements e ON s.shop_subdomain = e.shop_subdomain
GROUP BY s.shop_subdomain
