-- Uses: app_measurements, mondays
SELECT snapshot_date, iso3_code, app_version, count(*) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, iso3_code) AS device_share
FROM (
    SELECT snapshot_date, iso3_code, app_version
    FROM mondays JOIN app_measurements ON test_date BETWEEN snapshot_date - 30 AND snapshot_date
    WHERE iso3_code IS NOT NULL AND browser_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_date, school_uid, browser_id
        ORDER BY created_timestamp DESC, measurement_id DESC)
)
GROUP BY 1, 2, 3
