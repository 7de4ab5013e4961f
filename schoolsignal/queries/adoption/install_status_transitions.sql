-- Uses: school_hour_tests, mondays
WITH silences AS (
    SELECT snapshot_date, iso3_code, school_uid,
        date_sub('hour', max(created_timestamp::TIMESTAMP), snapshot_date::TIMESTAMP) // 24 AS days,
        date_sub('hour', max(created_timestamp::TIMESTAMP) FILTER (test_date < snapshot_date - 7),
            (snapshot_date - 7)::TIMESTAMP) // 24 AS before
    FROM mondays JOIN school_hour_tests ON test_date < snapshot_date
    GROUP BY 1, 2, 3
)
SELECT snapshot_date, iso3_code,
    if(before IS NULL, 'new', if(before > 30, 'drop-off', if(before > 21, 'at-risk', 'live')))
        AS previous_status,
    if(days > 30, 'drop-off', if(days > 21, 'at-risk', 'live')) AS install_status,
    count(*) AS schools
FROM silences
GROUP BY 1, 2, 3, 4
