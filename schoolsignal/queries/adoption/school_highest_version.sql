-- Uses: measurement_data, version_numbers
SELECT rt_source, school_uid, app_version AS max_app_version, major, minor, patch
FROM measurement_data LEFT JOIN version_numbers USING (app_version)
WHERE app_version IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY rt_source, school_uid ORDER BY major DESC, minor DESC, patch DESC, measurement_id)
