WITH parts AS (
    SELECT id, CASE WHEN json_valid(results) THEN results END AS body,
        json_extract(body, '$."NDTResult.S2C"') AS down,
        json_extract(body, '$."NDTResult.C2S"') AS up,
        json_extract(body, '$.NDTResult.S2C.LastServerMeasurement.TCPInfo') AS loss
    FROM measurements
)
SELECT id AS measurement_id,
    try_cast(regexp_extract(loss ->> 'Lost', '^[+-]?\d+$') AS INT) AS s2c_lost,
    try_cast(regexp_extract(loss ->> 'BytesRetrans', '^[+-]?\d+$') AS BIGINT) AS s2c_bytes_retrans,
    try_cast(regexp_extract(loss ->> 'BytesSent', '^[+-]?\d+$') AS BIGINT) AS s2c_bytes_sent,
    try_cast(down ->> '$.LastClientMeasurement.ElapsedTime' AS DOUBLE) AS s2c_elapsed_time,
    try_cast(up ->> '$.LastClientMeasurement.ElapsedTime' AS DOUBLE) AS c2s_elapsed_time,
    try_cast(regexp_extract(down ->> '$.LastServerMeasurement.TCPInfo.BytesAcked', '^[+-]?\d+$')
        AS BIGINT) AS s2c_bytes_acked,
    try_cast(regexp_extract(up ->> '$.LastServerMeasurement.TCPInfo.BytesAcked', '^[+-]?\d+$')
        AS BIGINT) AS c2s_bytes_acked,
    json_extract(down, '$.LastServerMeasurement')::VARCHAR AS s2c_final_snapshot,
    json_extract(up, '$.LastServerMeasurement')::VARCHAR AS c2s_final_snapshot
FROM parts
