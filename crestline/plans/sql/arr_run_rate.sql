-- uses: _revenue_ledger_days
SELECT round(12.167 * coalesce(sum(inc_amount), 0.0), 2) AS arr FROM _revenue_ledger_days
