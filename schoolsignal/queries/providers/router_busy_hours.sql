-- Uses: school_lookup
WITH hours AS (
    SELECT school_uid, hour(timezone(zone_name, sampled_at))::INT AS local_hour,
        count(*) AS samples, avg(inbound_traffic) AS mean_inbound,
        quantile_cont(inbound_traffic, 0.95) AS p95_inbound, avg(speed_download) AS mean_download
    FROM (SELECT DISTINCT * FROM qos_raw) JOIN school_lookup USING (school_uid)
    WHERE isodow(timezone(zone_name, sampled_at)) <= 5
    GROUP BY 1, 2
)
SELECT *, mean_download / max(mean_download) FILTER (mean_download > 0) OVER (
    PARTITION BY school_uid) AS speed_ratio
FROM hours
