-- uses: partner_payout_import
SELECT shop_subdomain,
       CAST(coalesce(sum(amount) FILTER (WHERE charged_at > TIMESTAMP '2026-06-01 00:00:00'), 0) AS DECIMAL(38, 2)) AS ltv_30d,
       CAST(coalesce(sum(amount) FILTER (WHERE charged_at > TIMESTAMP '2026-04-02 00:00:00'), 0) AS DECIMAL(38, 2)) AS ltv_90d,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS ltv_total
FROM partner_payout_import
WHERE charged_at < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY shop_subdomain
