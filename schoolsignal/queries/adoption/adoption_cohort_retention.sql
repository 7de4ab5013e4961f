WITH members AS (
    SELECT school_uid, iso3_code, date_trunc('month', min(created_at))::DATE AS cohort_month
    FROM school_master JOIN registrations USING (school_uid)
    GROUP BY 1, 2
), months AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-11-01')))::INT
        AS months_since
    FROM members
)
SELECT iso3_code, cohort_month, months_since, count(DISTINCT s.school_uid) AS cohort_schools,
    count(DISTINCT m.school_uid) AS active_schools, active_schools / cohort_schools AS retention
FROM months s
LEFT JOIN measurements m ON m.school_uid = s.school_uid AND m.test_source = 'App'
    AND date_diff('month', cohort_month, m.created_at::DATE) = months_since
GROUP BY 1, 2, 3
