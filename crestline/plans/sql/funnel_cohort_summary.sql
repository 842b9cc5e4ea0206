-- uses: stg_shops, _latest_profile_per_shop, funnel_progress
SELECT s.cohort_week, f.max_funnel_step, count(*) AS shops
FROM funnel_progress f JOIN stg_shops s ON s.shop_subdomain = f.shop_subdomain
GROUP BY 1, 2
