-- uses: partner_payout_import
WITH counted AS (
    SELECT shop_subdomain AS shop, CAST(date_trunc('month', charged_at) AS DATE) AS month, amount
    FROM partner_payout_import WHERE amount IS NOT NULL AND charged_at < TIMESTAMP '2026-07-01 00:00:00'
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(month), DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM counted
),
-- Every shop in every month, with what it pays then.
grid AS (
    SELECT s.shop, c.month, greatest(coalesce(sum(x.amount), 0), 0) AS now
    FROM (SELECT DISTINCT shop FROM counted) s CROSS JOIN calendar c LEFT JOIN counted x ON x.shop = s.shop AND x.month = c.month
    GROUP BY 1, 2
),
steps AS (
    SELECT *, coalesce(lag(now) OVER w, 0) AS before, coalesce(max(now) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
    FROM grid WINDOW w AS (PARTITION BY shop ORDER BY month)
)
SELECT month, CAST(sum(before) AS DECIMAL(38, 2)) AS opening,
       CAST(sum(CASE WHEN most = 0 THEN now ELSE 0 END) AS DECIMAL(38, 2)) AS new_revenue,
       CAST(sum(CASE WHEN most > 0 AND before = 0 THEN now ELSE 0 END) AS DECIMAL(38, 2)) AS reactivated,
       CAST(sum(CASE WHEN before > 0 AND now > before THEN now - before ELSE 0 END) AS DECIMAL(38, 2)) AS expansion,
       CAST(sum(CASE WHEN now > 0 AND now < before THEN before - now ELSE 0 END) AS DECIMAL(38, 2)) AS contraction,
       CAST(sum(CASE WHEN now = 0 THEN before ELSE 0 END) AS DECIMAL(38, 2)) AS churned,
       CAST(sum(now) AS DECIMAL(38, 2)) AS closing
FROM steps GROUP BY month
