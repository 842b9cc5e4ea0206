WITH installs AS (
    SELECT user_id, anonymous_id, event_ts AS installed_at
    FROM page_views
    WHERE user_id IS NOT NULL AND regexp_extract(page_url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) LIKE '/install%'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, message_id DESC) = 1
),
touches AS (
    SELECT * FROM page_views
    WHERE campaign_source IS NOT NULL
       OR regexp_extract(lower(trim(page_referrer)), '^(?:[a-z][a-z0-9+.-]*://)?([^/?#:]*)', 1) LIKE '%google%'
       OR regexp_extract(lower(trim(page_referrer)), '^(?:[a-z][a-z0-9+.-]*://)?([^/?#:]*)', 1) LIKE '%bing%'
       OR regexp_extract(lower(trim(page_referrer)), '^(?:[a-z][a-z0-9+.-]*://)?([^/?#:]*)', 1) LIKE '%duckduckgo%'
),
firsts AS (
    SELECT i.user_id, i.installed_at, t.event_ts, t.campaign_source, t.campaign_name, t.page_referrer,
           row_number() OVER (PARTITION BY i.user_id ORDER BY t.event_ts, t.message_id) AS n
    FROM installs i JOIN touches t ON t.anonymous_id = i.anonymous_id AND t.event_ts <= i.installed_at
)
SELECT i.user_id, i.installed_at, f.event_ts AS first_touch_at, f.campaign_source AS first_touch_source,
       f.campaign_name AS first_touch_campaign, f.page_referrer AS first_touch_referrer
FROM installs i LEFT JOIN firsts f ON f.user_id = i.user_id AND f.n = 1
