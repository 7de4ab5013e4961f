WITH changes AS (
    SELECT *, app_version IS DISTINCT FROM lag(app_version) OVER (
        PARTITION BY school_uid, browser_id ORDER BY created_at, id) AS changed
    FROM measurements
    WHERE test_source = 'App' AND school_uid IS NOT NULL AND browser_id IS NOT NULL
        AND created_at IS NOT NULL AND regexp_full_match(app_version, '\d{1,9}(\.\d{1,9}){2}')
), periods AS (
    SELECT school_uid, browser_id, period_number, app_version, min(created_at) AS valid_from,
        count(*) AS tests, try_cast(string_split(app_version, '.') AS INT[]) AS parts
    FROM (
        SELECT *, (count(*) FILTER (changed) OVER (
            PARTITION BY school_uid, browser_id ORDER BY created_at, id))::INT AS period_number
        FROM changes
    )
    GROUP BY 1, 2, 3, 4
)
SELECT school_uid, browser_id, period_number, app_version, valid_from,
    lead(valid_from) OVER w AS valid_to, tests,
    CASE WHEN parts > lag(parts) OVER w THEN 'upgrade' WHEN parts = lag(parts) OVER w THEN 'same'
        WHEN parts < lag(parts) OVER w THEN 'rollback' ELSE 'first' END AS change_type
FROM periods
WINDOW w AS (PARTITION BY school_uid, browser_id ORDER BY period_number)
