-- uses: stg_shops, _staged_installs, currency_rates, gmv_in_usd
-- compare: approximate (means are floating-point sums)
WITH b AS (SELECT g.*, s.cohort_month FROM gmv_in_usd g JOIN stg_shops s ON s.shop_subdomain = g.shop_subdomain),
m AS (SELECT cohort_month, avg(initial_gmv_usd) AS cm FROM b GROUP BY 1),
a AS (SELECT avg(gmv_usd) AS am FROM b)
SELECT b.shop_subdomain,
       CASE WHEN a.am <> 0 THEN b.gmv_usd / a.am - 1 END AS gmv_vs_all,
       CASE WHEN m.cm <> 0 THEN b.initial_gmv_usd / m.cm - 1 END AS initial_gmv_vs_cohort
FROM b CROSS JOIN a LEFT JOIN m ON m.cohort_month IS NOT DISTINCT FROM b.cohort_month
