-- Uses: school_lookup
SELECT iso3_code, admin1, date_trunc('hour', checked_at) AS hour_start,
    count(DISTINCT school_uid) AS schools_reporting,
    schools_reporting - count(DISTINCT school_uid) FILTER (is_connected) AS schools_down,
    schools_down >= 2 AND 2 * schools_down >= schools_reporting AS is_area_outage
FROM pings JOIN school_lookup USING (school_uid)
WHERE checked_at IS NOT NULL AND is_connected IS NOT NULL
GROUP BY 1, 2, 3
