SELECT created_at::DATE AS receipt_date, count(*) AS pings,
    count(*) FILTER (delay < 0) AS clock_ahead,
    count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
    count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day,
    count(*) FILTER (delay > 86400 AND delay <= 604800) AS within_week,
    count(*) FILTER (delay > 604800) AS later,
    median(delay) FILTER (delay >= 0) AS median_delay,
    quantile_cont(delay, 0.95) FILTER (delay >= 0) AS p95_delay,
    count(DISTINCT checked_at::DATE) AS dates_touched
FROM (SELECT DISTINCT *, (epoch_us(created_at) - epoch_us(checked_at)) / 1e6 AS delay FROM pings)
WHERE delay IS NOT NULL
GROUP BY 1
