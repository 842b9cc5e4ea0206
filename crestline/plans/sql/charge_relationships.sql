-- uses: stg_shops
SELECT charge_id, shop_subdomain
FROM usage_charges
WHERE shop_subdomain IS NOT NULL
  AND shop_subdomain NOT IN (SELECT shop_subdomain FROM stg_shops)
