-- Uses: app_school_summary
WITH routers AS (
    SELECT school_uid, device_id AS router_id, school_id_govt AS router_school_id_govt,
        min(sampled_at) AS router_first, max(sampled_at) AS router_last,
        count(*) AS router_measurements, count(DISTINCT report_date) AS router_days
    FROM qos_raw
    WHERE iso3_code = 'MNG' AND speed_download IS NOT NULL
    GROUP BY 1, 2, 3
), app AS (
    SELECT school_uid, COLUMNS('^.*$') AS "app_\0" FROM app_school_summary
    WHERE country = 'Mongolia' AND initial_registration_date IS NOT NULL
)
SELECT school_uid, router_id, router_school_id_govt,
    if(app_country IS NULL, 'libre', if(router_days IS NULL, 'app', 'both')) AS rtm_source,
    app_initial_registration_date, app_num_registration_attempts, app_first_measurement_date,
    app_last_measurement_date, app_last_version, app_highest_version, app_num_measurements,
    app_num_days_measured, app_primary_server, app_primary_isp, app_secondary_isp,
    router_first, router_last, router_measurements, router_days,
    (epoch_us(TIMESTAMP '2025-11-03') - greatest(coalesce(epoch_us(router_last), 0),
        coalesce(epoch_us(app_last_measurement_date), 0))) // 86400000000 AS days_since_last,
    school_id_govt, school_name, admin1, admin2, connectivity
FROM routers
FULL JOIN app USING (school_uid)
LEFT JOIN (SELECT * FROM school_master WHERE iso3_code = 'MNG') USING (school_uid)
