SELECT iso3_code, false AS is_total, provider, count(DISTINCT school_uid) AS schools,
    min(report_date) AS first_date
FROM qos
GROUP BY iso3_code, provider
UNION ALL
SELECT iso3_code, true, NULL, count(DISTINCT school_uid), min(report_date)
FROM qos
GROUP BY iso3_code
