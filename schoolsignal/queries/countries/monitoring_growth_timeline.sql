-- Uses: realtime_connectivity
SELECT country, day AS status_date, sum(schools_added)::BIGINT AS total_mapped,
    sum(connected_schools)::BIGINT AS total_connected,
    sum(realtime_schools)::BIGINT AS total_monitored,
    total_monitored / nullif(total_mapped, 0) AS monitored_share
FROM (
    SELECT *, unnest(generate_series(status_date, DATE '2025-11-03', INTERVAL 1 DAY))::DATE AS day
    FROM realtime_connectivity
    WHERE country IS NOT NULL
)
GROUP BY 1, 2
