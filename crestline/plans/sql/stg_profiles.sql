-- uses: _latest_profiles, currency_rates, _canonical_apps
SELECT p.user_key, p.id AS shop_subdomain, p.shopify_planname AS plan_name, p.analytics_gmv * r.rate AS gmv_usd,
       r.rate IS NULL AS currency_not_supported, a.apps_used,
       least(coalesce(p.apps_core_installedat, TIMESTAMP '2026-07-01 00:00:00'),
             coalesce(p.apps_pager_installedat, TIMESTAMP '2026-07-01 00:00:00'),
             coalesce(p.apps_tagger_installedat, TIMESTAMP '2026-07-01 00:00:00'),
             coalesce(p.apps_bundler_installedat, TIMESTAMP '2026-07-01 00:00:00'),
             coalesce(p.apps_reviews_installedat, TIMESTAMP '2026-07-01 00:00:00'),
             coalesce(p.apps_upsell_installedat, TIMESTAMP '2026-07-01 00:00:00'),
             coalesce(p.apps_loyalty_installedat, TIMESTAMP '2026-07-01 00:00:00'),
             coalesce(p.apps_formbuilder_installedat, TIMESTAMP '2026-07-01 00:00:00'),
             coalesce(p.apps_shipnote_installedat, TIMESTAMP '2026-07-01 00:00:00')) AS first_installed_at,
       coalesce(p.apps_core_isactive, p.apps_core_installedat IS NOT NULL) AS has_core,
       coalesce(p.apps_pager_isactive, p.apps_pager_installedat IS NOT NULL) AS has_pager,
       coalesce(p.apps_tagger_isactive, p.apps_tagger_installedat IS NOT NULL) AS has_tagger,
       coalesce(p.apps_bundler_isactive, p.apps_bundler_installedat IS NOT NULL) AS has_bundler,
       coalesce(p.apps_reviews_isactive, p.apps_reviews_installedat IS NOT NULL) AS has_reviews,
       coalesce(p.apps_upsell_isactive, p.apps_upsell_installedat IS NOT NULL) AS has_upsell,
       coalesce(p.apps_loyalty_isactive, p.apps_loyalty_installedat IS NOT NULL) AS has_loyalty,
       coalesce(p.apps_formbuilder_isactive, p.apps_formbuilder_installedat IS NOT NULL) AS has_forms,
       coalesce(p.apps_shipnote_isactive, p.apps_shipnote_installedat IS NOT NULL) AS has_shipnote
FROM _latest_profiles p
LEFT JOIN currency_rates r ON r.currency = p.analytics_currency
LEFT JOIN _canonical_apps a ON a.profile_row_id = p.profile_row_id
