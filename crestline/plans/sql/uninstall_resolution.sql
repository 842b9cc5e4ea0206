-- uses: stg_shops
SELECT shop_subdomain, uninstalled_at_pt FROM stg_shops
