-- uses: _latest_profiles, currency_rates, _canonical_apps, stg_profiles
SELECT s.user_key,
       CASE WHEN s.gmv_usd IS NULL AND s.plan_name IS NULL THEN NULL
            ELSE coalesce(s.gmv_usd > 3000, FALSE) OR coalesce(s.plan_name IN ('shopify_plus', 'advanced', 'professional'), FALSE)
       END AS is_mql,
       coalesce(p.apps_pager_installedat < p.apps_core_installedat, FALSE)
           OR coalesce(p.apps_tagger_installedat < p.apps_core_installedat, FALSE)
           OR coalesce(p.apps_bundler_installedat < p.apps_core_installedat, FALSE)
           OR coalesce(p.apps_reviews_installedat < p.apps_core_installedat, FALSE)
           OR coalesce(p.apps_upsell_installedat < p.apps_core_installedat, FALSE)
           OR coalesce(p.apps_loyalty_installedat < p.apps_core_installedat, FALSE)
           OR coalesce(p.apps_formbuilder_installedat < p.apps_core_installedat, FALSE)
           OR coalesce(p.apps_shipnote_installedat < p.apps_core_installedat, FALSE) AS is_pql,
       CASE WHEN p.apps_pager_installedat < p.apps_core_installedat THEN 'pager'
            WHEN p.apps_tagger_installedat < p.apps_core_installedat THEN 'tagger'
            WHEN p.apps_bundler_installedat < p.apps_core_installedat THEN 'bundler'
            WHEN p.apps_reviews_installedat < p.apps_core_installedat THEN 'reviews'
            WHEN p.apps_upsell_installedat < p.apps_core_installedat THEN 'upsell'
            WHEN p.apps_loyalty_installedat < p.apps_core_installedat THEN 'loyalty'
            WHEN p.apps_formbuilder_installedat < p.apps_core_installedat THEN 'forms'
            WHEN p.apps_shipnote_installedat < p.apps_core_installedat THEN 'shipnote'
            ELSE 'core' END AS first_product
FROM stg_profiles s JOIN _latest_profiles p ON p.user_key = s.user_key
