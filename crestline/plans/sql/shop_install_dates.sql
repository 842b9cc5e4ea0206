-- uses: _eligible_installs
WITH p AS (
    SELECT shop_subdomain, created_at AS t FROM _eligible_installs
    UNION ALL
    SELECT shop_subdomain, CAST(first_dt AS TIMESTAMP) FROM special_accounts WHERE kind = 'contract'
),
d AS (SELECT shop_subdomain, min(t) AS f, max(t) AS l FROM p GROUP BY shop_subdomain)
SELECT shop_subdomain, f AS first_installed_at_utc, l AS latest_installed_at_utc,
       timezone('America/Los_Angeles', timezone('UTC', f)) AS first_installed_at_pt,
       CAST(date_trunc('week', timezone('America/Los_Angeles', timezone('UTC', f))) AS DATE) AS cohort_week,
       CAST(date_trunc('month', timezone('America/Los_Angeles', timezone('UTC', f))) AS DATE) AS cohort_month
FROM d
