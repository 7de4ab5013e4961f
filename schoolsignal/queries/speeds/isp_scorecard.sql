-- Uses: valid_tests
WITH taken AS (
    SELECT t.*, json_extract(CASE WHEN json_valid(m.results) THEN m.results END,
            '$."NDTResult.S2C".LastServerMeasurement.TCPInfo') AS tcp,
        try_cast(regexp_extract(tcp ->> 'BytesRetrans', '^[+-]?\d+$') AS BIGINT) AS resent,
        try_cast(regexp_extract(tcp ->> 'BytesSent', '^[+-]?\d+$') AS BIGINT) AS sent
    FROM valid_tests t JOIN measurements m ON m.id = t.measurement_id
    WHERE iso3_code IS NOT NULL AND isp_asn IS NOT NULL
), per_school AS (
    SELECT iso3_code, isp_asn, school_uid, count(*) AS n,
        median(round(download_speed * 100)) AS hundredths,
        sum(resent) FILTER (sent > 0) AS resent,
        sum(sent) FILTER (sent > 0 AND resent IS NOT NULL) AS sent
    FROM taken
    GROUP BY 1, 2, 3
), spellings AS (
    SELECT iso3_code, isp_asn, isp_name FROM taken
    WHERE isp_name IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY iso3_code, isp_asn ORDER BY count(*) DESC, isp_name) = 1
)
SELECT iso3_code, isp_asn, isp_name, sum(n)::BIGINT AS tests, count(*) AS schools,
    median(hundredths) / 100 AS median_download,
    (rank() OVER (PARTITION BY iso3_code ORDER BY median(hundredths) DESC))::INT AS speed_rank,
    sum(resent) / sum(sent) AS retransmission_rate
FROM per_school LEFT JOIN spellings USING (iso3_code, isp_asn)
GROUP BY 1, 2, 3
