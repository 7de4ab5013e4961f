-- Uses: measurement_data, provider_feed_daily
WITH app AS (
    SELECT school_uid, test_date AS report_date, count(*) AS app_tests,
        count(DISTINCT device_id) AS app_devices, avg(download_speed) AS app_download,
        avg(upload_speed) AS app_upload, avg(latency) AS app_latency, max(isp_name) AS detected_isp,
        max(server_location) AS detected_server, max(app_version) AS app_version
    FROM measurement_data
    WHERE country = 'Mongolia'
    GROUP BY 1, 2
), routers AS (
    SELECT school_uid, report_date, COLUMNS('^.*$') AS "router_\0"
    FROM provider_feed_daily
    WHERE iso3_code = 'MNG'
)
SELECT DISTINCT school_uid, report_date,
    if(app_tests IS NULL, 'libre', if(router_iso3_code IS NULL, 'app', 'both')) AS data_source,
    app_tests, app_devices, app_download, app_upload, app_latency,
    detected_isp, detected_server, app_version, router_num_measurements,
    router_speed_download_mean, router_speed_download_max,
    router_speed_upload_mean, router_speed_upload_max,
    router_inbound_traffic_sum, router_outbound_traffic_sum,
    school_id_govt, school_name, admin1, admin2, connectivity
FROM app
FULL JOIN routers USING (school_uid, report_date)
LEFT JOIN (SELECT * FROM school_master WHERE iso3_code = 'MNG') USING (school_uid)
