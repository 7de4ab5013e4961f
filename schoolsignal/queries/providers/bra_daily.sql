-- Uses: bra_programme_schools
WITH days AS (
    SELECT school_uid, school_id_govt, report_date, avg(COLUMNS('^.*_mean$')) AS "\0",
        sum(sample_count)::BIGINT AS num_measurements
    FROM qos
    WHERE iso3_code = 'BRA'
    GROUP BY 1, 2, 3
), rated AS (
    SELECT d.*, school_name, admin1, num_students, student_band, download_speed_benchmark,
        coalesce(fund_tax_exempt, 'FALSE') AS fund_tax_exempt,
        coalesce(fund_install, 'FALSE') AS fund_install,
        speed_download_mean AS s, download_speed_benchmark AS b
    FROM days d LEFT JOIN bra_programme_schools p ON p.school_uid = d.school_uid
)
SELECT * EXCLUDE (s, b),
    if(s >= b, '1 - good', if(s > 1 AND s < b, '2 - moderate', if(s < 1, '3 - bad', 'unknown')))
        AS benchmark_status,
    if(s >= b, 'pass', if(s < b, 'fail', 'unknown')) AS benchmark_pass_fail,
    s - b AS benchmark_gap, if(b > 0, s / b, NULL) AS benchmark_ratio,
    if(num_students > 0, s / num_students, NULL) AS mbps_per_student,
    mbps_per_student - 1 AS mbps_per_student_gap,
    if(num_students > 0, if(mbps_per_student < 1, 'fail', 'pass'), 'unknown') AS target_pass_fail
FROM rated
