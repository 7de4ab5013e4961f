-- Uses: app_measurements, mondays
SELECT snapshot_date, school_uid, iso3_code, test_date, count(*) AS n, list(notes) AS triggers
FROM mondays JOIN app_measurements ON test_date BETWEEN snapshot_date - 30 AND snapshot_date
WHERE is_weekday AND local_hour BETWEEN 8 AND 16
GROUP BY 1, 2, 3, 4
