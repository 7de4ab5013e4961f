-- Uses: bra_daily
WITH school_weeks AS (
    SELECT school_uid, date_trunc('week', report_date)::DATE AS week_start,
        avg(speed_download_mean) AS s, avg(download_speed_benchmark) AS b,
        s / nullif(avg(num_students), 0) AS per_student,
        if(s >= b, 1, if(s >= 1 AND s < b, 2, if(s < 1, 3, 4))) AS class
    FROM bra_daily
    GROUP BY 1, 2
), weeks AS (
    SELECT week_start, count(school_uid) AS total, avg(per_student) AS mean,
        [count(school_uid) FILTER (class = 1), count(school_uid) FILTER (class = 2),
            count(school_uid) FILTER (class = 3), count(school_uid) FILTER (class = 4),
            count(school_uid) FILTER (per_student >= 1)] AS cw
    FROM school_weeks
    GROUP BY 1
), compared AS (
    SELECT *, [round(100 * (cw[i] - pw[i]) / nullif(pw[i], 0)) / 100 FOR i IN range(1, 6)] AS rel
    FROM (
        SELECT *, lag(cw) OVER w AS pw, lag(mean) OVER w AS previous_mean FROM weeks
        WINDOW w AS (ORDER BY week_start NULLS LAST)
    )
)
SELECT week_start, total AS cw_total, cw[1] AS cw_good, cw[2] AS cw_moderate, cw[3] AS cw_bad,
    cw[4] AS cw_unknown, cw[5] AS cw_above_target, mean AS cw_per_student,
    pw[1] AS pw_good, pw[2] AS pw_moderate, pw[3] AS pw_bad, pw[4] AS pw_unknown,
    pw[5] AS pw_above_target, previous_mean AS pw_per_student,
    cw[1] - pw[1] AS change_good, cw[2] - pw[2] AS change_moderate, cw[3] - pw[3] AS change_bad,
    rel[1] AS relative_good, rel[2] AS relative_moderate, rel[3] AS relative_bad,
    rel[4] AS relative_unknown, rel[5] AS relative_above_target,
    (mean - previous_mean) / nullif(round(previous_mean, 2), 0) AS relative_per_student
FROM compared
