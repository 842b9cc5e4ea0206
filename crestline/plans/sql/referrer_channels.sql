WITH h AS (
    SELECT *, nullif(regexp_extract(lower(trim(page_referrer)), '^(?:[a-z][a-z0-9+.-]*://)?([^/?#:]*)', 1), '') AS host,
           page_referrer IS NULL OR trim(page_referrer) = '' AS blank
    FROM page_views
)
SELECT message_id,
       CASE WHEN campaign_source IS NOT NULL THEN lower(campaign_source)
            WHEN blank THEN 'direct'
            WHEN host LIKE '%google%' OR host LIKE '%bing%' OR host LIKE '%duckduckgo%' THEN 'search'
            WHEN host LIKE '%facebook%' OR host = 't.co' OR host LIKE '%.t.co' THEN 'social'
            WHEN host LIKE '%apps.shopify.com%' THEN 'app_store'
            WHEN host LIKE '%admin.shopify.com%' THEN 'in_app'
            ELSE host END AS channel,
       CASE WHEN campaign_source IS NULL AND NOT blank AND coalesce(host LIKE '%admin.shopify.com%', FALSE) THEN ''
            ELSE page_referrer END AS referrer
FROM h
