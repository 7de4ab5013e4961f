-- Uses: usable_timezones
WITH registry AS (
    SELECT s.school_uid, c.country_name AS country,
        (SELECT min(zone_name) FROM usable_timezones WHERE iso3 = c.iso3_format) AS zone_name
    FROM schools s LEFT JOIN countries c ON c.iso2 = s.country_code
    QUALIFY row_number() OVER (PARTITION BY s.school_uid ORDER BY s.id, c.id) = 1
), located AS (
    SELECT *, timezone(coalesce(zone_name, 'UTC'), checked_at) AS clock,
        hour(clock) BETWEEN 8 AND 19 AS by_day
    FROM pings JOIN registry USING (school_uid)
    WHERE checked_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
)
SELECT school_uid, browser_id, clock::DATE AS local_date, country,
    count(*) AS ping_records, count(DISTINCT app_local_uuid) AS distinct_checks,
    count(*) FILTER (by_day) AS day_pings,
    count(*) FILTER (by_day AND is_connected) AS day_connected,
    count(*) FILTER (by_day AND NOT is_connected) AS day_not_connected,
    ping_records - day_pings AS night_pings,
    count(*) FILTER (is_connected) - day_connected AS night_connected,
    count(*) FILTER (NOT is_connected) - day_not_connected AS night_not_connected,
    avg(latency) AS latency_ping,
    round(100 * count(*) FILTER (is_connected) / ping_records) / 100 AS uptime,
    round(100 * day_connected / nullif(day_pings, 0)) / 100 AS day_uptime
FROM located
GROUP BY 1, 2, 3, 4
