WITH samples AS (
    SELECT * FROM qos_raw WHERE sampled_at IS NOT NULL AND speed_download IS NOT NULL
), nearest AS (
    SELECT t.school_uid, t.download / 1000 AS app, s.speed_download AS router
    FROM measurements t
    LEFT JOIN samples s ON s.school_uid = t.school_uid
        AND abs(epoch_us(s.sampled_at) - epoch_us(t.created_at)) <= 1800000000
    WHERE t.test_source = 'App' AND t.created_at IS NOT NULL AND t.download IS NOT NULL
        AND t.school_uid IN (SELECT school_uid FROM samples)
    QUALIFY 1 = row_number() OVER (PARTITION BY t.id ORDER BY
        abs(epoch_us(s.sampled_at) - epoch_us(t.created_at)), s.sampled_at, s.speed_download)
)
SELECT school_uid, count(*) AS tests, count(router) AS paired_tests,
    avg(app) FILTER (router IS NOT NULL) AS app_mean, avg(router) AS router_mean,
    avg(abs(app - router)) AS mean_abs_difference
FROM nearest
GROUP BY 1
