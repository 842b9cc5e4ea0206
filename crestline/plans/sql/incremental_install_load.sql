SELECT install_id, shop_subdomain, created_at, loaded_at FROM shop_installs
