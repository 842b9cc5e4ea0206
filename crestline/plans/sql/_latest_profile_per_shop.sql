-- The newest profile version of each shop id updated before the run (a fragment).
SELECT * FROM user_profiles
WHERE updatedat < TIMESTAMP '2026-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatedat DESC, profile_row_id DESC) = 1
