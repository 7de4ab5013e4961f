-- Uses: school_master_enriched, school_hour_tests, school_top_networks, school_tags
-- Uses: school_registration_stats, school_highest_version
WITH activity AS (
    SELECT school_uid, min(local_created_timestamp) AS first_measurement_date,
        max(created_timestamp) AS last_measurement_date,
        date_sub('hour', last_measurement_date::TIMESTAMP, TIMESTAMP '2025-11-03') // 24 AS days,
        count(DISTINCT device_id) AS num_devices_measured
    FROM school_hour_tests
    GROUP BY school_uid
), lists AS (
    SELECT school_uid, map(list(attribute), list(entries)) AS top
    FROM (
        SELECT school_uid, attribute,
            string_agg(attribute_value || '=' || tests, '; ' ORDER BY value_rank) AS entries
        FROM school_top_networks
        GROUP BY 1, 2
    )
    GROUP BY school_uid
)
SELECT school_uid, country, iso3_code, school_name, school_id_govt, admin1, admin2, connectivity,
    if(first_registration_attempt IS NULL, 'No', 'Yes') AS registered,
    if(days IS NULL, 'No', 'Yes') AS sending_data,
    first_measurement_date, last_measurement_date, days AS days_since_last,
    if(days IS NULL, 'Unknown', if(days > 30, 'drop-off', if(days > 21, 'at-risk', 'live')))
        AS install_status,
    num_devices_registered, devices_still_logged_in, num_devices_measured, max_app_version,
    top['source'] AS top_sources, top['server'] AS top_servers,
    top['isp'] AS top_isps, top['asn'] AS top_asns, canton, credit_status, province
FROM school_master_enriched
LEFT JOIN activity USING (school_uid)
LEFT JOIN lists USING (school_uid)
LEFT JOIN school_registration_stats USING (school_uid)
LEFT JOIN (SELECT * FROM school_highest_version WHERE rt_source = 'App') USING (school_uid)
LEFT JOIN school_tags USING (school_uid)
