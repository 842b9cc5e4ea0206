SELECT install_id, shop_subdomain, 'core' AS app,
       timezone('America/Los_Angeles', timezone('UTC', created_at)) AS installed_at_pt,
       CASE WHEN json_valid(shopify) THEN json_extract_string(shopify, '$.plan_name') END AS plan_name, status
FROM shop_installs
WHERE is_deleted = FALSE
  AND shop_subdomain NOT IN (SELECT shop_subdomain FROM special_accounts WHERE kind = 'staff')
