-- Uses: measurement_data
WITH devices AS (
    SELECT school_uid, browser_id, device_id,
        count(DISTINCT local_created_timestamp) AS num_measurements,
        count(DISTINCT local_created_timestamp::DATE) AS num_days_measured,
        min(local_created_timestamp) AS first_measurement_date,
        first({'clock': local_created_timestamp, 'version': app_version, 'source': rt_source}
            ORDER BY created_timestamp DESC, measurement_id DESC) AS latest,
        [histogram(server_location), histogram(isp_name), histogram(isp_asn)] AS counts
    FROM measurement_data
    GROUP BY 1, 2, 3
), summarised AS (
    SELECT *, date_sub('hour', latest.clock, TIMESTAMP '2025-11-03') // 24 AS days,
        [nullif(array_to_string([e.name || '=' || -e.n FOR e IN list_sort(
            [{'n': -c.value::BIGINT, 'name': c.key} FOR c IN map_entries(h)])[:5]], '; '), '')
            FOR h IN counts] AS top
    FROM devices
)
SELECT * EXCLUDE (latest, counts, days, top), latest.clock AS last_measurement_date,
    latest.version AS last_app_version, latest.source AS last_source, days AS days_since_last,
    if(days IS NULL, 'Unknown', if(days > 30, 'drop-off', if(days > 21, 'at-risk', 'live')))
        AS install_status,
    top[1] AS top_servers, top[2] AS top_isps, top[3] AS top_asns
FROM summarised
