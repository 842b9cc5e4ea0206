-- uses: stg_shops, _latest_profile_per_shop
WITH steps(feed, action, step_order, step_name) AS (
    VALUES ('flow', 'create_new_workflow_action_click', 2, 'Added a Step to a Workflow'),
           ('workflow', 'create', 3, 'Created a Workflow'), ('workflow', 'install_template', 3, 'Created a Workflow'),
           ('flow', 'workflow_create', 3, 'Created a Workflow'), ('flow', 'workflow_install_template', 3, 'Created a Workflow'),
           ('flow', 'workflow_save', 4, 'Saved a Workflow'), ('workflow', 'test', 5, 'Tested a Workflow'),
           ('workflow', 'enable', 6, 'Enabled a Workflow'), ('flow', 'workflow_enable', 6, 'Enabled a Workflow')
),
names(step_order, step_name) AS (
    VALUES (1, 'Installed the App'), (2, 'Added a Step to a Workflow'), (3, 'Created a Workflow'),
           (4, 'Saved a Workflow'), (5, 'Tested a Workflow'), (6, 'Enabled a Workflow')
),
ach AS (
    SELECT e.user_id AS shop_subdomain, s.step_order,
           min(timezone('America/Los_Angeles', timezone('UTC', e.event_ts))) AS t
    FROM product_events e JOIN steps s ON e.feed = s.feed AND e.action = s.action
    WHERE e.user_id IN (SELECT shop_subdomain FROM stg_shops)
    GROUP BY 1, 2
    UNION ALL
    SELECT shop_subdomain, 1, first_installed_at_pt FROM stg_shops WHERE first_installed_at_pt IS NOT NULL
),
top AS (SELECT shop_subdomain, max(step_order) AS m, arg_max(t, step_order) AS t FROM ach GROUP BY 1)
SELECT s.shop_subdomain, CAST(top.m AS INTEGER) AS max_funnel_step,
       CASE WHEN p.apps_core_meta_activatedat_value IS NOT NULL THEN '7-Activated'
            ELSE CAST(top.m AS VARCHAR) || '-' || n.step_name END AS max_funnel_step_name,
       top.t AS max_funnel_step_achieved_at_pt,
       top.m >= 3 AS has_a_workflow, top.m >= 4 AS has_saved_workflow, top.m >= 6 AS has_enabled_workflow
FROM stg_shops s
LEFT JOIN top ON top.shop_subdomain = s.shop_subdomain
LEFT JOIN names n ON n.step_order = top.m
LEFT JOIN _latest_profile_per_shop p ON p.id = s.shop_subdomain
