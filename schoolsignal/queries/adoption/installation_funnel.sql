WITH installations AS (
    SELECT r.school_uid, r.user_id, min(r.created_at) AS since,
        list(m.created_at) AS times, max(m.created_at) AS latest
    FROM registrations r
    LEFT JOIN measurements m
        ON m.test_source = 'App' AND m.school_uid = r.school_uid AND m.browser_id = r.user_id
    WHERE r.school_uid IS NOT NULL AND r.user_id IS NOT NULL AND r.created_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT iso3_code, date_trunc('month', since)::DATE AS cohort_month, count(*) AS registered,
    count(*) - count(latest) AS never_tested,
    count(*) FILTER (len([t FOR t IN times IF t >= since AND t - INTERVAL 168 HOUR < since]) > 0)
        AS tested_in_first_week,
    count(*) FILTER (latest - INTERVAL 720 HOUR >= since) AS tested_after_a_month,
    count(*) FILTER (latest > TIMESTAMPTZ '2025-10-12 00:00:00+00') AS still_live
FROM installations LEFT JOIN school_master USING (school_uid)
GROUP BY 1, 2
