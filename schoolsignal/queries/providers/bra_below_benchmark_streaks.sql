-- Uses: rated_days
WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT school_uid, date_trunc('week', report_date)::DATE AS monday,
        avg(speed_download_mean) AS speed, speed < max(download_speed_benchmark) AS below
    FROM rated_days
    GROUP BY 1, 2
), streaks AS (
    SELECT school_uid, monday AS first_week, monday, speed FROM weeks w
    WHERE below AND NOT EXISTS (
        SELECT 1 FROM weeks p
        WHERE p.school_uid = w.school_uid AND p.monday = w.monday - 7 AND p.below)
    UNION ALL
    SELECT s.school_uid, s.first_week, w.monday, w.speed
    FROM streaks s JOIN weeks w ON w.school_uid = s.school_uid AND w.monday = s.monday + 7
    WHERE w.below
)
SELECT school_uid, first_week, max(monday) AS last_week, count(*) AS weeks,
    min(speed) AS worst_speed, max(monday) = max(latest) AS is_open
FROM streaks
JOIN (SELECT school_uid, max(monday) AS latest FROM weeks GROUP BY 1) USING (school_uid)
GROUP BY 1, 2
