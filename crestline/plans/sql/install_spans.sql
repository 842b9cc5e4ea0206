WITH ev AS (SELECT *, lower(shop_subdomain) AS shop FROM app_lifecycle),
ins AS (SELECT event_id, shop, event_ts FROM ev WHERE event = 'app_installed'),
outs AS (SELECT shop, event_ts FROM ev WHERE event = 'app_uninstalled'),
paired AS (
    SELECT i.event_id, i.shop, i.event_ts AS installed_at,
           (SELECT min(o.event_ts) FROM outs o WHERE o.shop = i.shop AND o.event_ts >= i.event_ts) AS uninstalled_at
    FROM ins i
)
SELECT event_id, shop AS shop_subdomain, installed_at, uninstalled_at,
       CAST(date_diff('day', CAST(installed_at AS DATE), CAST(coalesce(uninstalled_at, TIMESTAMP '2026-07-01 00:00:00') AS DATE)) AS BIGINT)
           AS days_installed,
       CAST(date_diff('hour', date_trunc('hour', installed_at),
                      date_trunc('hour', coalesce(uninstalled_at, TIMESTAMP '2026-07-01 00:00:00'))) AS BIGINT) AS hours_installed,
       uninstalled_at IS NULL AS is_open
FROM paired
