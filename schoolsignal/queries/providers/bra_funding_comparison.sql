-- Uses: rated_days
SELECT report_month, student_band, funded, count(*) AS schools,
    count(*) FILTER (speed >= download_speed_benchmark) AS schools_at_benchmark,
    schools_at_benchmark / count(*) AS benchmark_share, median(speed) AS median_speed
FROM (
    SELECT school_uid, date_trunc('month', report_date)::DATE AS report_month, student_band,
        fund_install ILIKE 'true' AS funded, download_speed_benchmark,
        avg(speed_download_mean) AS speed
    FROM rated_days
    GROUP BY ALL
)
GROUP BY 1, 2, 3
