SELECT user_id, feed, action, min(event_ts) AS first_at FROM product_events
WHERE user_id IS NOT NULL
  AND (feed, action) IN (('flow', 'create_new_workflow_action_click'), ('workflow', 'create'),
                         ('workflow', 'install_template'), ('flow', 'workflow_create'), ('flow', 'workflow_install_template'),
                         ('flow', 'workflow_save'), ('workflow', 'test'), ('workflow', 'enable'), ('flow', 'workflow_enable'))
GROUP BY 1, 2, 3
