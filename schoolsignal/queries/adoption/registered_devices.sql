-- Uses: device_activity, school_lookup, school_master_enriched, app_version_funnel, school_tags
SELECT DISTINCT a.school_uid, a.browser_id,
    coalesce(r.device_hardware_id, a.device_id) AS device_id,
    coalesce(l.country, m.country) AS country, coalesce(l.iso3_code, m.iso3_code) AS iso3_code,
    r.created AS initial_registration_date, r.app_version AS initial_app_version,
    r.installed_path, r.is_active, r.windows_username, r.wifi_connections, f.current_app_version,
    a.* EXCLUDE (school_uid, browser_id, device_id),
    if(r.created IS NULL, 'No', 'Yes') AS registered,
    if(r.app_version IS NULL, 'No', 'Yes') AS installed,
    if(a.first_measurement_date IS NULL, 'No', 'Yes') AS sending_data,
    t.canton, coalesce(t.credit_status, 'not included') AS credit_status, t.province
FROM registrations r
JOIN device_activity a ON a.school_uid = r.school_uid AND a.browser_id = r.user_id
LEFT JOIN school_lookup l ON l.school_uid = r.school_uid
LEFT JOIN school_master_enriched m ON m.school_uid = r.school_uid
LEFT JOIN app_version_funnel f ON f.school_uid = r.school_uid AND f.browser_id = r.user_id
LEFT JOIN school_tags t ON t.school_uid = r.school_uid
