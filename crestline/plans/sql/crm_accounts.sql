-- uses: stg_shops, stg_billing_accounts, shop_workflow_usage
SELECT s.shop_subdomain, 'https://admin.shopify.com/store/' || s.shop_subdomain AS shop_link,
       nullif(s.install_id, '') AS account_install_id, nullif(s.status, '') AS account_status, nullif(s.shopify_plan_name, '') AS account_shopify_plan_name,
       s.first_installed_at_pt AS account_first_installed_at_pt, s.first_installed_on_pt AS account_first_installed_on_pt,
       s.uninstalled_at_pt AS account_uninstalled_at_pt, s.minutes_until_uninstall AS account_minutes_until_uninstall,
       s.is_custom_app AS account_is_custom_app, s.is_shopify_zombie_plan AS account_is_shopify_zombie_plan,
       nullif(b.plan_name, '') AS billing_plan_name, b.plan_price AS billing_plan_price, nullif(b.plan_interval, '') AS billing_plan_interval,
       b.daily_plan_revenue AS billing_daily_plan_revenue, b.trial_ends_at AS billing_trial_ends_at, nullif(b.billing_method, '') AS billing_billing_method,
       b.overage_last_count AS billing_overage_last_count, nullif(b.plan_status, '') AS billing_plan_status,
       u.workflows_count AS usage_workflows_count, u.enabled_workflows_count AS usage_enabled_workflows_count,
       u.templates_count AS usage_templates_count, u.is_using_pro_apps AS usage_is_using_pro_apps, u.is_puc AS usage_is_puc
FROM stg_shops s LEFT JOIN stg_billing_accounts b ON b.shop_subdomain = s.shop_subdomain
LEFT JOIN shop_workflow_usage u ON u.shop_subdomain = s.shop_subdomain
