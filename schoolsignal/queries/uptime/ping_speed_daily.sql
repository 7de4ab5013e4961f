-- Uses: ping_daily_uptime, device_daily_speed, app_version_funnel
WITH paired AS (
    SELECT coalesce(p.school_uid, t.school_uid) AS school_uid,
        coalesce(p.browser_id, t.browser_id) AS browser_id,
        coalesce(p.local_date, t.local_date) AS local_date,
        t.school_uid AS test_school_uid, coalesce(p.country, t.country) AS country, t.app_version,
        if(p.local_date IS NULL, 'yes', 'no') AS ping_records_null,
        48 - coalesce(p.day_pings, 0) AS missing_pings,
        p.* EXCLUDE (school_uid, browser_id, local_date, country),
        t.* EXCLUDE (school_uid, browser_id, local_date, country, app_version)
    FROM ping_daily_uptime p
    FULL JOIN device_daily_speed t ON t.browser_id = p.browser_id AND t.local_date = p.local_date
)
SELECT * REPLACE (coalesce(app_version, (
    SELECT max(current_app_version) FROM app_version_funnel f
    WHERE f.school_uid = d.school_uid AND f.browser_id = d.browser_id)) AS app_version)
FROM paired d
WHERE local_date <= DATE '2025-11-03' AND EXISTS (
    SELECT 1 FROM ping_daily_uptime p
    WHERE p.school_uid = d.school_uid AND p.local_date <= d.local_date)
