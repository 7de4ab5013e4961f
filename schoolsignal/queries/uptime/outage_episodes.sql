WITH checks AS (
    SELECT school_uid, browser_id, checked_at, bool_or(is_connected) AS up
    FROM pings
    WHERE school_uid IS NOT NULL AND browser_id IS NOT NULL AND checked_at IS NOT NULL
        AND is_connected IS NOT NULL
    GROUP BY 1, 2, 3
), neighbours AS (
    SELECT *,
        NOT lag(up) OVER w AND checked_at <= lag(checked_at) OVER w + INTERVAL 30 MINUTE AS goes_on,
        if(lead(up) OVER w AND lead(checked_at) OVER w <= checked_at + INTERVAL 30 MINUTE,
            lead(checked_at) OVER w, NULL) AS recovery
    FROM checks
    WINDOW w AS (PARTITION BY school_uid, browser_id ORDER BY checked_at)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (
        PARTITION BY school_uid, browser_id ORDER BY checked_at) AS episode
    FROM neighbours
    WHERE NOT up
)
SELECT school_uid, browser_id, min(checked_at) AS started_at, max(checked_at) AS last_failed_at,
    max(recovery) AS recovered_at, count(*) AS failed_checks,
    (epoch_us(coalesce(recovered_at, last_failed_at)) - epoch_us(started_at)) / 1e6
        AS duration_seconds
FROM numbered
GROUP BY school_uid, browser_id, episode
