-- Uses: app_measurements
SELECT iso3_code,
    CASE WHEN detected_wifi_frequency < 3000 THEN '2.4 GHz'
        WHEN detected_wifi_frequency >= 3000 THEN '5 GHz' ELSE 'none' END AS wifi_band,
    CASE WHEN detected_wifi_quality >= 70 THEN 'strong' WHEN detected_wifi_quality >= 40 THEN 'fair'
        WHEN detected_wifi_quality < 40 THEN 'weak' ELSE 'unknown' END AS quality_band,
    count(*) AS tests, count(DISTINCT school_uid) AS schools,
    median(download_speed) AS median_download, avg(download_speed / school_mean) AS relative_speed
FROM (
    SELECT *, avg(download_speed) OVER (PARTITION BY school_uid) AS school_mean
    FROM app_measurements
    WHERE iso3_code IS NOT NULL AND download_speed > 0
)
GROUP BY 1, 2, 3
