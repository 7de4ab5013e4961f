-- Uses: bra_programme_schools
WITH feed AS (
    SELECT school_uid, school_id_govt AS feed_school_id_govt,
        min(reported_at) AS first_measurement_date, max(reported_at) AS last_measurement_date,
        count(DISTINCT report_date) AS num_days_measured
    FROM qos
    WHERE iso3_code = 'BRA'
    GROUP BY 1, 2
)
SELECT school_uid, feed_school_id_govt,
    coalesce(school_id_govt, feed_school_id_govt) AS school_id_govt,
    school_name, admin1, admin2, connectivity, num_students, student_band, download_speed_benchmark,
    coalesce(fund_tax_exempt, 'FALSE') AS fund_tax_exempt,
    coalesce(fund_install, 'FALSE') AS fund_install,
    first_measurement_date, last_measurement_date, num_days_measured,
    date_sub('hour', last_measurement_date::TIMESTAMP, TIMESTAMP '2025-11-03') // 24
        AS days_since_last,
    if(first_measurement_date IS NULL, 'no', 'yes') AS registered
FROM feed FULL JOIN (SELECT * FROM bra_programme_schools WHERE in_master) USING (school_uid)
