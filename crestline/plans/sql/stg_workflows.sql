-- uses: stg_shops
SELECT workflow_id, shop_subdomain, name AS workflow_name, template AS template_name, enabled AS is_enabled,
       is_premium, is_deleted,
       timezone('America/Los_Angeles', timezone('UTC', created_at)) AS created_at_pt,
       timezone('America/Los_Angeles', timezone('UTC', updated_at)) AS updated_at_pt
FROM workflows
WHERE created_at < TIMESTAMP '2026-07-01 00:00:00'
  AND template <> 'shopify/order/send_order_report_card_email'
  AND shop_subdomain IN (SELECT shop_subdomain FROM stg_shops)
