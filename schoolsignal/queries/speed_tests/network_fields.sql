WITH payloads AS (
    SELECT id,
        CASE WHEN json_valid(server_info) THEN server_info END AS server,
        CASE WHEN json_valid(client_info) THEN client_info END AS client,
        json_extract(CASE WHEN json_valid(wifi_connections) THEN wifi_connections END, '$[0]')
            AS wifi
    FROM measurements
)
SELECT id AS measurement_id,
    server ->> 'City' AS server_location,
    client ->> 'ISP' AS detected_isp_raw,
    client ->> 'ASN' AS detected_isp_asn,
    client ->> 'IP' AS detected_isp_ip_address,
    client ->> 'Country' AS client_country,
    wifi ->> 'ssid' AS detected_wifi_ssid,
    wifi ->> 'model' AS detected_wifi_model,
    try_cast(regexp_extract(wifi ->> 'quality', '^[+-]?\d+$') AS INT) AS detected_wifi_quality,
    try_cast(wifi ->> 'signalLevel' AS DECIMAL(10, 2)) AS detected_wifi_signal,
    try_cast(regexp_extract(wifi ->> 'txRate', '^[+-]?\d+$') AS INT) AS detected_wifi_tx_rate,
    try_cast(regexp_extract(wifi ->> 'channel', '^[+-]?\d+$') AS INT) AS detected_wifi_channel,
    try_cast(regexp_extract(wifi ->> 'frequency', '^[+-]?\d+$') AS INT) AS detected_wifi_frequency
FROM payloads
