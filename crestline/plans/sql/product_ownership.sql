-- uses: _latest_profiles
WITH f AS (
    SELECT user_key,
           coalesce(apps_core_isactive, apps_core_installedat IS NOT NULL) AS has_core, apps_core_installedat IS NOT NULL AS ever_core,
           coalesce(apps_pager_isactive, apps_pager_installedat IS NOT NULL) AS has_pager, apps_pager_installedat IS NOT NULL AS ever_pager,
           coalesce(apps_tagger_isactive, apps_tagger_installedat IS NOT NULL) AS has_tagger, apps_tagger_installedat IS NOT NULL AS ever_tagger,
           coalesce(apps_bundler_isactive, apps_bundler_installedat IS NOT NULL) AS has_bundler, apps_bundler_installedat IS NOT NULL AS ever_bundler,
           coalesce(apps_reviews_isactive, apps_reviews_installedat IS NOT NULL) AS has_reviews, apps_reviews_installedat IS NOT NULL AS ever_reviews,
           coalesce(apps_upsell_isactive, apps_upsell_installedat IS NOT NULL) AS has_upsell, apps_upsell_installedat IS NOT NULL AS ever_upsell,
           coalesce(apps_loyalty_isactive, apps_loyalty_installedat IS NOT NULL) AS has_loyalty, apps_loyalty_installedat IS NOT NULL AS ever_loyalty,
           coalesce(apps_formbuilder_isactive, apps_formbuilder_installedat IS NOT NULL) AS has_forms, apps_formbuilder_installedat IS NOT NULL AS ever_forms,
           coalesce(apps_shipnote_isactive, apps_shipnote_installedat IS NOT NULL) AS has_shipnote, apps_shipnote_installedat IS NOT NULL AS ever_shipnote
    FROM _latest_profiles
)
SELECT *,
       CAST(CAST(has_core AS INTEGER) + CAST(has_pager AS INTEGER) + CAST(has_tagger AS INTEGER) + CAST(has_bundler AS INTEGER)
            + CAST(has_reviews AS INTEGER) + CAST(has_upsell AS INTEGER) + CAST(has_loyalty AS INTEGER)
            + CAST(has_forms AS INTEGER) + CAST(has_shipnote AS INTEGER) AS INTEGER) AS owned_count,
       has_pager OR has_tagger OR has_bundler OR has_reviews OR has_upsell OR has_loyalty OR has_forms OR has_shipnote
           AS has_any_sibling
FROM f
