-- Uses: ping_hourly
WITH days AS (
    SELECT school_uid, browser_id,
        unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
            AS local_date
    FROM ping_hourly
    WHERE school_uid IS NOT NULL AND browser_id IS NOT NULL AND local_date <= DATE '2025-11-03'
    GROUP BY 1, 2
), hours AS (
    SELECT *, local_hour - coalesce(max(if(ping_records > 0, local_hour, NULL)) OVER (
        PARTITION BY school_uid, browser_id, local_date ORDER BY local_hour), 7) AS silent_for
    FROM (SELECT *, unnest(generate_series(8, 19)) AS local_hour FROM days)
    LEFT JOIN ping_hourly USING (school_uid, browser_id, local_date, local_hour)
)
SELECT school_uid, browser_id, local_date,
    (count(*) FILTER (connected_pings > 0))::INT AS online_hours,
    (count(*) FILTER (connected_pings = 0))::INT AS offline_hours,
    (count(*) FILTER (ping_records IS NULL))::INT AS silent_hours,
    max(silent_for)::INT AS longest_silence
FROM hours
WHERE isodow(local_date) <= 5
GROUP BY 1, 2, 3
