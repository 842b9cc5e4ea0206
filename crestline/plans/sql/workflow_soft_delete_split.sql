SELECT shop_subdomain,
       count(*) FILTER (WHERE is_deleted = FALSE) AS live,
       count(*) FILTER (WHERE is_deleted = TRUE) AS deleted,
       count(*) FILTER (WHERE is_deleted IS NULL) AS unflagged
FROM workflows
GROUP BY shop_subdomain
