-- uses: attribution_merge, billable_tasks, nth_billable_run, partner_payout_import, customer_ltv
WITH m AS (
    SELECT shop_subdomain, coalesce(nullif(lower(trim(source)), 'undefined'), '') AS source,
           coalesce(nullif(lower(trim(campaign)), 'undefined'), '') AS campaign
    FROM attribution_merge
)
SELECT m.source, m.campaign, count(*) AS shops, count(*) FILTER (n.is_activated) AS activated_shops,
       count(*) FILTER (l.ltv_total > 0) AS paying_shops, CAST(coalesce(sum(l.ltv_total), 0) AS DECIMAL(38, 2)) AS ltv_total
FROM m LEFT JOIN nth_billable_run n ON n.shop_subdomain = m.shop_subdomain
LEFT JOIN customer_ltv l ON l.shop_subdomain = m.shop_subdomain
GROUP BY 1, 2
