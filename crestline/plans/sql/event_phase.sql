-- uses: _latest_profile_per_shop
SELECT e.event_id, e.user_id, e.action, e.event_ts,
       CASE WHEN p.apps_core_meta_activatedat_value IS NOT NULL
                 AND timezone('America/Los_Angeles', timezone('UTC', e.event_ts)) >= p.apps_core_meta_activatedat_value
            THEN 'activated' ELSE 'onboarding' END AS phase
FROM product_events e LEFT JOIN _latest_profile_per_shop p ON p.id = e.user_id
