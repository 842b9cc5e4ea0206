-- uses: _latest_profiles, currency_rates, _canonical_apps, stg_profiles, partner_payout_import, customer_ltv
SELECT s.user_key, s.shop_subdomain, s.has_core AS core_is_live, s.has_pager AS pager_is_live,
       s.has_tagger AS tagger_is_live, s.has_bundler AS bundler_is_live, s.has_reviews AS reviews_is_live,
       s.has_upsell AS upsell_is_live, s.has_loyalty AS loyalty_is_live, s.has_forms AS forms_is_live,
       s.has_shipnote AS shipnote_is_live,
       CAST(CAST(s.has_core AS INTEGER) + CAST(s.has_pager AS INTEGER) + CAST(s.has_tagger AS INTEGER)
            + CAST(s.has_bundler AS INTEGER) + CAST(s.has_reviews AS INTEGER) + CAST(s.has_upsell AS INTEGER)
            + CAST(s.has_loyalty AS INTEGER) + CAST(s.has_forms AS INTEGER) + CAST(s.has_shipnote AS INTEGER) AS INTEGER)
           AS live_app_count,
       CAST(coalesce(l.ltv_total, 0) AS DECIMAL(38, 2)) AS ltv_total
FROM stg_profiles s LEFT JOIN customer_ltv l ON l.shop_subdomain = s.shop_subdomain
WHERE s.shop_subdomain NOT IN (SELECT shop_subdomain FROM special_accounts WHERE kind = 'staff')
