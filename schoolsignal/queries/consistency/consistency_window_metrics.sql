-- Uses: app_measurements, window_days
SELECT snapshot_date, school_uid, iso3_code, school_first_date,
    len([back FOR back IN range(31) IF isodow(snapshot_date - back::INT) <= 5
        AND snapshot_date - back::INT >= school_first_date]) AS school_weekdays,
    active_days, days_meeting_target, len(triggers) AS total_measurements,
    len([t FOR t IN triggers IF t = 'startup']) AS startup_count,
    len([t FOR t IN triggers IF t = 'daily']) AS daily_count,
    len([t FOR t IN triggers IF t = 'manual']) AS manual_count,
    len([t FOR t IN triggers IF t = 'first']) AS first_count,
    round(100 * total_measurements / active_days) / 100 AS tests_per_active_day,
    round(250 * credited / active_days) / 10 AS quality_pct,
    round(1000 * active_days / school_weekdays) / 10 AS coverage_pct,
    round(1000 * days_meeting_target / active_days) / 10 AS readiness_pct
FROM (
    SELECT snapshot_date, school_uid, iso3_code, count(*) AS active_days,
        count(*) FILTER (n >= 4) AS days_meeting_target, sum(least(n, 4)) AS credited,
        flatten(list(triggers)) AS triggers
    FROM window_days
    GROUP BY 1, 2, 3
)
JOIN (
    SELECT school_uid, min(test_date) AS school_first_date FROM app_measurements GROUP BY 1
) USING (school_uid)
