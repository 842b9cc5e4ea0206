WITH q AS (
    SELECT quote_currency_id AS currency, value AS rate, rate_date
    FROM fx_rates
    WHERE base_currency_id = 'USD' AND rate_date < DATE '2026-07-01' AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY quote_currency_id ORDER BY rate_date DESC, value DESC) = 1
)
SELECT currency, rate, rate_date FROM q
UNION ALL
SELECT 'USD', 1.0::DOUBLE, NULL::DATE WHERE NOT EXISTS (SELECT 1 FROM q WHERE currency = 'USD')
