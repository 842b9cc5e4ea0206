SELECT replace(lower(shop), '.myshopify.com', '') AS shop_subdomain,
       try_strptime(trim(replace(charge_creation_time, ' UTC', '')), '%Y-%m-%d %H:%M:%S') AS charged_at,
       TRY_CAST(nullif(trim(partner_sale), '') AS DECIMAL(18, 2)) AS amount,
       charge_type
FROM partner_payouts
WHERE try_strptime(trim(replace(charge_creation_time, ' UTC', '')), '%Y-%m-%d %H:%M:%S') IS NOT NULL
