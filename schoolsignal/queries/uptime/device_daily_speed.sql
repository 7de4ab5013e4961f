-- Uses: app_measurements, version_numbers
SELECT school_uid, browser_id, app_version, local_created_timestamp::DATE AS local_date, country,
    count(*) AS measurement_records, avg(download_speed) AS download_speed,
    avg(upload_speed) AS upload_speed, avg(latency) AS latency_meter,
    avg(COLUMNS('^data_.*_gb$')) AS "avg_\0", sum(COLUMNS('^data_.*_gb$')) AS "total_\0",
    count(*) FILTER (notes = 'startup') AS notes_startup_count,
    count(*) FILTER (notes = 'daily') AS notes_daily_count,
    count(*) FILTER (notes = 'manual') AS notes_manual_count,
    count(notes) - notes_startup_count - notes_daily_count - notes_manual_count
        AS notes_other_count,
    max(major) AS major, max(minor) AS minor, max(patch) AS patch
FROM app_measurements LEFT JOIN version_numbers USING (app_version)
WHERE local_date > DATE '2025-05-01'
GROUP BY 1, 2, 3, 4, 5
