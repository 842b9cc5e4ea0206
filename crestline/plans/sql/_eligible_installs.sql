-- Install documents that count at all (a fragment used by other queries).
SELECT i.*, CASE WHEN json_valid(shopify) THEN json_extract_string(shopify, '$.plan_name') END AS plan_name
FROM shop_installs i
WHERE is_deleted = FALSE
  AND provider <> 'sandbox_proxy'
  AND status NOT IN ('banned')
  AND created_at < TIMESTAMP '2026-07-01 00:00:00'
  AND (CASE WHEN json_valid(shopify) THEN json_extract_string(shopify, '$.plan_name') END)
      NOT IN ('staff', 'staff_business', 'shopify_alumni')
