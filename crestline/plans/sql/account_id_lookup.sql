SELECT k.shop_subdomain, max(i.install_id) AS account_id
FROM (SELECT DISTINCT shop_subdomain FROM workflows) k RIGHT JOIN shop_installs i ON i.shop_subdomain = k.shop_subdomain
GROUP BY 1
