-- Uses: school_lookup
WITH hours AS (
    SELECT s.school_uid, p.browser_id,
        date_trunc('hour', timezone(s.zone_name, p.checked_at)) AS local_date_hour,
        count(*) AS n, count(*) FILTER (is_connected) AS up, avg(latency) AS latency_ping
    FROM (SELECT DISTINCT * FROM pings) p
    LEFT JOIN school_lookup s ON s.school_uid = p.school_uid
    WHERE p.checked_at >= TIMESTAMPTZ '2025-08-05 00:00:00+00'
    GROUP BY 1, 2, 3
)
SELECT school_uid, browser_id, local_date_hour, local_date_hour::DATE AS local_date,
    hour(local_date_hour)::INT AS local_hour,
    local_date_hour - INTERVAL 1 HOUR AS local_date_minus_1hr,
    local_hour BETWEEN 8 AND 20 AS is_school_hours,
    school_id_govt, school_name, country, admin1, admin2,
    n AS ping_records, up AS connected_pings, 4 - n AS missing_pings, n / 4 AS availability,
    round(100 * up / n) / 100 AS uptime, latency_ping
FROM hours LEFT JOIN school_lookup USING (school_uid)
