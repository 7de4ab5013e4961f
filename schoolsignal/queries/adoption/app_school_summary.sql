-- Uses: measurement_data, dated_registrations, school_master_enriched, school_highest_version
WITH registered AS (
    SELECT school_uid, min(created_date) AS initial_registration_date,
        count(DISTINCT created) AS num_registration_attempts
    FROM dated_registrations
    WHERE school_uid IS NOT NULL
    GROUP BY school_uid
), activity AS (
    SELECT school_uid, count(*) AS num_measurements,
        count(DISTINCT local_created_timestamp::DATE) AS num_days_measured,
        min(created_timestamp) AS first_measurement_date,
        max(created_timestamp) AS last_measurement_date,
        first(app_version ORDER BY created_timestamp DESC, measurement_id DESC) AS last_version,
        [list_sort([{'n': -c.value::BIGINT, 'name': c.key} FOR c IN map_entries(h)])
            FOR h IN [histogram(server_location), histogram(isp_name), histogram(isp_asn)]] AS top
    FROM measurement_data
    GROUP BY school_uid
)
SELECT school_uid, country, initial_registration_date, num_registration_attempts,
    activity.* EXCLUDE (school_uid, top), max_app_version AS highest_version,
    top[1][1].name AS primary_server, top[1][2].name AS secondary_server,
    top[2][1].name AS primary_isp, top[2][2].name AS secondary_isp,
    top[3][1].name AS primary_asn, top[3][2].name AS secondary_asn
FROM registered
LEFT JOIN school_master_enriched USING (school_uid)
LEFT JOIN activity USING (school_uid)
LEFT JOIN (SELECT * FROM school_highest_version WHERE rt_source = 'App') USING (school_uid)
