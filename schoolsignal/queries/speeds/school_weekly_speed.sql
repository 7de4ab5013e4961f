-- Uses: valid_tests
SELECT school_uid, date_trunc('week', local_created_timestamp)::DATE AS week_start,
    count(*) AS tests, count(DISTINCT local_created_timestamp::DATE) AS test_days,
    median(round(download_speed * 100)) / 100 AS median_download,
    median(upload_speed) AS median_upload, median(latency) AS median_latency,
    coalesce(max(download_speed_benchmark), 50) AS benchmark,
    if(median_download >= benchmark, 'good', if(median_download >= 1, 'moderate', 'bad'))
        AS benchmark_status
FROM valid_tests LEFT JOIN school_master USING (school_uid)
WHERE is_weekday AND local_hour BETWEEN 8 AND 16
GROUP BY 1, 2
