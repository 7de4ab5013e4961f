-- Uses: school_lookup, network_fields, transfer_fields
WITH matches AS (
    SELECT m.id, s.school_row_id
    FROM measurements m JOIN school_lookup s USING (school_uid)
    WHERE m.test_source = 'App'
    UNION ALL
    SELECT m.id, min(s.school_row_id)
    FROM measurements m
    JOIN network_fields n ON n.measurement_id = m.id
    JOIN school_lookup s ON s.school_id_govt = m.school_id_govt
        AND trim(s.iso2_code, ' ') = trim(n.client_country, ' ')
    WHERE m.test_source = 'MLab'
    GROUP BY m.id
)
SELECT m.id AS measurement_id,
    if(test_source = 'App', 'App', 'Mlab') AS rt_source,
    if(test_source = 'App', m.school_uid, s.school_uid) AS school_uid,
    s.school_name, s.school_id_govt, s.country, s.iso3_code,
    created_at AS created_timestamp, created_at::DATE AS test_date,
    timezone(s.zone_name, created_at) AS local_created_timestamp,
    hour(local_created_timestamp)::INT AS local_hour,
    dayname(local_created_timestamp) AS local_day_of_week,
    (isodow(local_created_timestamp) <= 5) IS TRUE AS is_weekday,
    if(local_hour BETWEEN 8 AND 16, '8am-4pm(within school hrs)', '5pm-7am(outside school hrs)')
        AS measurement_time_window,
    round(download::DECIMAL(24, 6) * 0.001, 2)::DOUBLE AS download_speed,
    round(upload::DECIMAL(24, 6) * 0.001, 2)::DOUBLE AS upload_speed,
    latency,
    data_downloaded // 1000 / 1048576 AS data_downloaded_gb,
    data_uploaded // 1000 / 1048576 AS data_uploaded_gb,
    data_usage // 1000 / 1048576 AS data_usage_gb,
    coalesce(app_version, if(test_source = 'MLab', 'mlab', NULL)) AS app_version,
    notes, browser_id, device_hardware_id AS device_id, installed_path, windows_username,
    n.* EXCLUDE (measurement_id), t.* EXCLUDE (measurement_id)
FROM measurements m
JOIN network_fields n ON n.measurement_id = m.id
JOIN transfer_fields t ON t.measurement_id = m.id
LEFT JOIN matches ON matches.id = m.id
LEFT JOIN school_lookup s ON s.school_row_id = matches.school_row_id
WHERE test_source IN ('App', 'MLab')
