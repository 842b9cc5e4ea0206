-- uses: stg_shops
SELECT charge_id, shop_subdomain, subscription_id, billed_count, billed_amount,
       timezone('America/Los_Angeles', timezone('UTC', created_at)) AS charged_at_pt,
       CAST(timezone('America/Los_Angeles', timezone('UTC', created_at)) AS DATE) AS charged_on_pt
FROM usage_charges
WHERE shop_subdomain IN (SELECT shop_subdomain FROM stg_shops)
