SELECT CAST(d AS DATE) AS date_day
FROM (SELECT min(created_at)::DATE AS f FROM shop_installs WHERE created_at < TIMESTAMP '2026-07-01 00:00:00') m,
     generate_series(m.f, DATE '2026-06-30', INTERVAL 1 DAY) g(d)
WHERE m.f IS NOT NULL
