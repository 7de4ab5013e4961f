-- Uses: school_lookup
SELECT school_uid, date_trunc('week', clock)::DATE AS week_start,
    count(DISTINCT clock::DATE) AS observed_days,
    observed_days - count(DISTINCT clock::DATE) FILTER (is_connected) AS offline_days,
    count(DISTINCT clock) AS observed_hours,
    count(DISTINCT clock) FILTER (is_connected) AS online_hours,
    online_hours / observed_hours AS uptime
FROM (
    SELECT *, date_trunc('hour', timezone(zone_name, checked_at)) AS clock
    FROM pings JOIN school_lookup USING (school_uid)
)
WHERE is_connected IS NOT NULL AND isodow(clock) <= 5 AND hour(clock) BETWEEN 8 AND 19
GROUP BY 1, 2
