WITH kids AS (
    SELECT s.workflow_id, s.workflow_id IN (SELECT workflow_id FROM workflows WHERE workflow_id IS NOT NULL) AS has_parent
    FROM workflow_steps s WHERE s.workflow_id IS NOT NULL
),
agg AS (SELECT count(*) AS children, count(*) FILTER (WHERE NOT has_parent) AS orphans FROM kids)
SELECT children, orphans,
       CAST(CASE WHEN children > 0 THEN round(100.0 * orphans / children) END AS BIGINT) AS orphan_percent,
       CAST(CASE WHEN children > 0 THEN round(100.0 * orphans / children) END AS BIGINT) = 0 AS passed
FROM agg
