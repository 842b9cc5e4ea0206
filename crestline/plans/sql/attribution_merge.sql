-- uses: first_touch_attribution
WITH server AS (
    SELECT lower(shop_subdomain) AS shop_subdomain, utm_source, utm_campaign, utm_medium, referer
    FROM app_lifecycle WHERE event = 'app_installed'
    QUALIFY row_number() OVER (PARTITION BY lower(shop_subdomain) ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT s.shop_subdomain, coalesce(f.first_touch_source, s.utm_source) AS source,
       coalesce(f.first_touch_campaign, s.utm_campaign) AS campaign, s.utm_medium AS medium,
       coalesce(f.first_touch_referrer, s.referer) AS referrer
FROM server s LEFT JOIN first_touch_attribution f ON f.user_id = s.shop_subdomain
