-- Per profile row: the app list sorted with one of each utility app removed (a fragment).
WITH l0 AS (
    SELECT profile_row_id, apps_core_meta_appsused_value AS raw,
           list_sort(string_split(apps_core_meta_appsused_value, ',')) AS items
    FROM user_profiles
),
l1 AS (SELECT profile_row_id, raw, CASE WHEN list_position(items, 'transform') > 0 THEN list_concat(items[1:list_position(items, 'transform') - 1], items[list_position(items, 'transform') + 1:]) ELSE items END AS items FROM l0),
l2 AS (SELECT profile_row_id, raw, CASE WHEN list_position(items, 'filter') > 0 THEN list_concat(items[1:list_position(items, 'filter') - 1], items[list_position(items, 'filter') + 1:]) ELSE items END AS items FROM l1),
l3 AS (SELECT profile_row_id, raw, CASE WHEN list_position(items, 'loop') > 0 THEN list_concat(items[1:list_position(items, 'loop') - 1], items[list_position(items, 'loop') + 1:]) ELSE items END AS items FROM l2),
l4 AS (SELECT profile_row_id, raw, CASE WHEN list_position(items, 'delay') > 0 THEN list_concat(items[1:list_position(items, 'delay') - 1], items[list_position(items, 'delay') + 1:]) ELSE items END AS items FROM l3),
l5 AS (SELECT profile_row_id, raw, CASE WHEN list_position(items, 'logs') > 0 THEN list_concat(items[1:list_position(items, 'logs') - 1], items[list_position(items, 'logs') + 1:]) ELSE items END AS items FROM l4),
l6 AS (SELECT profile_row_id, raw, CASE WHEN list_position(items, 'iterator') > 0 THEN list_concat(items[1:list_position(items, 'iterator') - 1], items[list_position(items, 'iterator') + 1:]) ELSE items END AS items FROM l5)
SELECT profile_row_id, CASE WHEN raw IS NOT NULL AND raw <> '' THEN array_to_string(items, ',') END AS apps_used FROM l6
