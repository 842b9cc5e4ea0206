-- uses: _canonical_apps
SELECT profile_row_id, apps_used FROM _canonical_apps
