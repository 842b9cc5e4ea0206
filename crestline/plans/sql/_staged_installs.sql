-- uses: stg_shops
-- The staged shops with the documents of their staged install (a fragment).
SELECT s.*, i.shopify, i.billing, i.analytics, i.entitlements,
       CASE WHEN s.is_custom_app THEN 'usd'
            WHEN json_valid(i.shopify) THEN json_extract_string(i.shopify, '$.currency') END AS currency
FROM stg_shops s LEFT JOIN shop_installs i ON s.install_id = i.install_id
