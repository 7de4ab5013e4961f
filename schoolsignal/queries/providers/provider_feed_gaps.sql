WITH days AS (
    SELECT iso3_code, provider, report_date, count(DISTINCT school_uid) AS schools
    FROM qos
    WHERE report_date <= DATE '2025-11-03'
    GROUP BY ALL
), followed AS (
    SELECT d.*, min(later.report_date) AS resumed
    FROM days d LEFT JOIN days later ON later.iso3_code = d.iso3_code
        AND later.provider IS NOT DISTINCT FROM d.provider AND later.report_date > d.report_date
    GROUP BY ALL
)
SELECT iso3_code, provider, report_date + 1 AS first_missing,
    coalesce(resumed, DATE '2025-11-03') - 1 AS last_missing,
    (last_missing - report_date)::INT AS missing_days, schools AS schools_before,
    resumed IS NULL AS is_open
FROM followed
WHERE missing_days >= 3
