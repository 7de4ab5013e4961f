-- Uses: normalised_tests
WITH outcomes AS (
    SELECT measurement_id, rt_source, created_timestamp, school_uid, school_id_govt, device_id,
        unnest([1, 2, 3, 4]) AS n,
        unnest(['test incomplete', 'insufficient data', 'test too short', 'test too long'])
            AS phrase,
        unnest(['', ' (<8192 bytes)', ' (<9s)', ' (>60s)']) AS detail,
        unnest([s2c_final_snapshot IS NULL, s2c_bytes_acked < 8192,
            s2c_elapsed_time < 9, s2c_elapsed_time > 60]) AS down,
        unnest([c2s_final_snapshot IS NULL, c2s_bytes_acked < 8192,
            c2s_elapsed_time < 9, c2s_elapsed_time > 60]) AS up
    FROM normalised_tests
)
SELECT measurement_id, rt_source, created_timestamp, school_uid, school_id_govt, device_id,
    min(if(down AND n = 1, 'fail', 'pass')) AS s2c_is_complete,
    min(if(down AND n = 2, 'fail', 'pass')) AS s2c_is_small,
    min(if(down AND n = 3, 'fail', 'pass')) AS s2c_is_short,
    min(if(down AND n = 4, 'fail', 'pass')) AS s2c_is_long,
    min(if(up AND n = 1, 'fail', 'pass')) AS c2s_is_complete,
    min(if(up AND n = 2, 'fail', 'pass')) AS c2s_is_small,
    min(if(up AND n = 3, 'fail', 'pass')) AS c2s_is_short,
    min(if(up AND n = 4, 'fail', 'pass')) AS c2s_is_long,
    min(if(down, 'fail', 'pass')) AS pass_fail_download,
    string_agg(phrase || detail, ', ' ORDER BY n) FILTER (down) AS reasons_failed_download,
    min(if(up, 'fail', 'pass')) AS pass_fail_upload,
    string_agg(phrase || detail, ', ' ORDER BY n) FILTER (up) AS reasons_failed_upload,
    min(if(down OR up, 'fail', 'pass')) AS pass_fail_overall,
    string_agg(phrase || CASE WHEN down AND up THEN ' (download & upload)'
        WHEN down THEN ' (download)' WHEN up THEN ' (upload)' END, ', ' ORDER BY n)
        AS reasons_failed_overall
FROM outcomes
GROUP BY ALL
