-- Uses: school_weekly_speed, school_weekly_uptime, school_tags
SELECT school_uid, week_start, credit_status, tests, median_download, benchmark, observed_hours,
    uptime, CASE
        WHEN median_download < benchmark AND uptime < 0.9 THEN 'slow and unreliable'
        WHEN median_download < benchmark THEN 'slow'
        WHEN uptime < 0.9 THEN 'unreliable'
        WHEN tests IS NULL OR observed_hours IS NULL THEN 'partly measured'
        ELSE 'met' END AS service_level
FROM school_weekly_speed FULL JOIN school_weekly_uptime USING (school_uid, week_start)
LEFT JOIN school_tags USING (school_uid)
