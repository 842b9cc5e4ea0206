-- uses: billable_tasks, entitlement_features
-- compare: approximate (amounts are floating-point sums)
WITH r AS (
    SELECT shop_subdomain, CAST(date_trunc('month', created_at) AS DATE) AS month, count(DISTINCT task_id) AS n
    FROM billable_tasks WHERE is_billable AND created_at < TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1, 2
),
c AS (
    SELECT shop_subdomain, CAST(date_trunc('month', created_at) AS DATE) AS month, sum(billed_count) AS n, sum(billed_amount) AS amount
    FROM usage_charges WHERE created_at < TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1, 2
)
SELECT shop_subdomain, month, coalesce(r.n, 0) AS run_actions, CAST(coalesce(c.n, 0) AS BIGINT) AS billed_actions,
       CAST(coalesce(c.n, 0) - coalesce(r.n, 0) AS BIGINT) AS action_difference, coalesce(c.amount, 0) AS billed_amount,
       coalesce(r.n, 0) * TRY_CAST(e.price_per_action AS DOUBLE) AS expected_amount
FROM r FULL JOIN c USING (shop_subdomain, month) LEFT JOIN entitlement_features e USING (shop_subdomain)
