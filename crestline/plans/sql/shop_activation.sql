-- uses: stg_shops, _eligible_installs, launch_sessions, _latest_profile_per_shop
SELECT s.shop_subdomain,
       CAST(p.apps_core_meta_activatedat_value AS DATE) IS NOT NULL AS is_activated,
       CAST(p.apps_core_meta_activatedat_value AS DATE) AS activation_date_pt,
       CAST(date_diff('day', s.first_installed_on_pt, CAST(p.apps_core_meta_activatedat_value AS DATE)) AS BIGINT)
           AS days_to_activation,
       CAST(date_diff('day', l.launch_session_date, CAST(p.apps_core_meta_activatedat_value AS DATE)) AS BIGINT)
           AS days_from_launch_session
FROM stg_shops s
LEFT JOIN _latest_profile_per_shop p ON p.id = s.shop_subdomain
LEFT JOIN launch_sessions l ON l.shop_subdomain = s.shop_subdomain
