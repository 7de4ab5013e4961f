-- Uses: valid_tests
WITH days AS (
    SELECT school_uid, local_created_timestamp::DATE AS local_date,
        median(round(download_speed * 100)) AS hundredths
    FROM valid_tests
    WHERE local_created_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.school_uid, d.local_date, d.hundredths / 100 AS day_download,
    count(b.local_date) AS baseline_days,
    if(baseline_days >= 5, median(b.hundredths) / 100, NULL) AS baseline_download,
    baseline_days >= 5 AND 2 * d.hundredths < median(b.hundredths) AS is_drop
FROM days d
LEFT JOIN days b ON b.school_uid = d.school_uid AND d.local_date - b.local_date BETWEEN 1 AND 28
GROUP BY d.school_uid, d.local_date, d.hundredths
