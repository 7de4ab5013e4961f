-- Uses: version_numbers, dated_registrations, school_master_enriched
WITH devices AS (
    SELECT school_uid, browser_id,
        first(app_version ORDER BY created_at, id) AS first_app_version,
        first(app_version ORDER BY major DESC, patch DESC, created_at, id) AS current_app_version,
        min(created_at) AS first_measurement_date, max(created_at) AS last_measurement_date,
        first(created_at ORDER BY major DESC, patch DESC, created_at, id) AS version_update_date
    FROM measurements LEFT JOIN version_numbers USING (app_version)
    WHERE test_source = 'App'
    GROUP BY 1, 2
)
SELECT DISTINCT d.school_uid, d.browser_id, r.device_hardware_id AS device_id,
    m.country, m.world_region, m.school_id_govt,
    if(r.created_date IS NULL, 'no', 'yes') AS registered,
    r.created_date AS initial_registration_date,
    if(contains(lower(r.app_version), 'mlab'), 'mlab', 'App') AS initial_rt_source,
    r.app_version AS initial_app_version, d.* EXCLUDE (school_uid, browser_id),
    if(r.app_version <> '', r.app_version, 'null') || ' (initial)' AS initial_label,
    if(first_app_version <> '', first_app_version, 'null') || ' (first)' AS first_label,
    if(current_app_version <> '', current_app_version, 'null') || ' (current)' AS current_label
FROM dated_registrations r
JOIN devices d ON d.school_uid = r.school_uid AND d.browser_id = r.user_id
LEFT JOIN school_master_enriched m ON m.school_uid = r.school_uid
