-- uses: first_touch_attribution, referrer_channels
WITH t AS (
    SELECT v.*, c.channel FROM page_views v JOIN referrer_channels c USING (message_id)
    WHERE c.channel NOT IN ('', 'undefined', 'direct', 'in_app')
),
j AS (
    SELECT f.user_id, t.event_ts, t.message_id, t.channel, nullif(t.campaign_name, '') AS campaign
    FROM first_touch_attribution f JOIN t ON t.event_ts <= f.installed_at
     AND (t.user_id = f.user_id
          OR t.user_id IS NULL AND EXISTS (SELECT 1 FROM page_views o WHERE o.user_id = f.user_id AND o.anonymous_id = t.anonymous_id))
),
n AS (
    SELECT *, row_number() OVER w AS up, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, message_id DESC) AS down,
           lag(channel) OVER w AS previous
    FROM j WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, message_id)
),
a AS (
    SELECT user_id, count(*) AS touches, string_agg(channel, ' > ' ORDER BY up) FILTER (previous IS DISTINCT FROM channel) AS channel_path
    FROM n GROUP BY 1
)
SELECT f.user_id, f.installed_at, coalesce(a.touches, 0) AS touches, a.channel_path,
       b.channel AS first_touch_channel, b.campaign AS first_touch_campaign, timezone('America/Los_Angeles', timezone('UTC', b.event_ts)) AS first_touch_at_pt,
       e.channel AS last_touch_channel, e.campaign AS last_touch_campaign, timezone('America/Los_Angeles', timezone('UTC', e.event_ts)) AS last_touch_at_pt,
       date_diff('day', CAST(timezone('America/Los_Angeles', timezone('UTC', b.event_ts)) AS DATE),
                 CAST(timezone('America/Los_Angeles', timezone('UTC', f.installed_at)) AS DATE)) AS days_to_install
FROM first_touch_attribution f
LEFT JOIN a ON a.user_id = f.user_id
LEFT JOIN n b ON b.user_id = f.user_id AND b.up = 1
LEFT JOIN n e ON e.user_id = f.user_id AND e.down = 1
