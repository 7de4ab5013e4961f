-- Uses: school_lookup
SELECT iso3_code, week_start, cause, count(DISTINCT id) AS failed_checks,
    count(DISTINCT school_uid) AS schools,
    failed_checks / sum(failed_checks) OVER (PARTITION BY iso3_code, week_start) AS failure_share
FROM (
    SELECT *, date_trunc('week', checked_at)::DATE AS week_start, CASE
        WHEN coalesce(trim(error_message, ' '), '') = '' THEN 'not given'
        WHEN error_message ILIKE '%not resolved%' OR error_message ILIKE '%dns%' THEN 'name lookup'
        WHEN error_message ILIKE '%unreachable%' THEN 'no route'
        WHEN error_message ILIKE '%timeout%' OR error_message ILIKE '%timed out%' THEN 'timeout'
        WHEN error_message ILIKE '%reset%' OR error_message ILIKE '%refused%'
            THEN 'connection dropped'
        ELSE 'other' END AS cause
    FROM pings JOIN school_lookup USING (school_uid)
    WHERE NOT is_connected AND checked_at IS NOT NULL
)
GROUP BY 1, 2, 3
