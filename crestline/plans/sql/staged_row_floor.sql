-- uses: stg_shops
SELECT count(*) AS row_count, count(*) >= 4000 AS passed_floor,
       CAST(CASE WHEN count(*) > 0 THEN count(first_installed_at_utc) / count(*) END AS DOUBLE) AS first_installed_share
FROM stg_shops
