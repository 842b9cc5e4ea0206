SELECT install_id, shop_subdomain, created_at, status, loaded_at FROM (
    SELECT * FROM shop_installs
    QUALIFY row_number() OVER (PARTITION BY install_id ORDER BY loaded_at DESC NULLS LAST) = 1
) WHERE NOT coalesce(is_deleted, FALSE)
