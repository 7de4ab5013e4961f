WITH live AS (
    SELECT s.*, c.country_name AS country, c.id IS NOT NULL AS known
    FROM schools s LEFT JOIN countries c ON c.id = s.country_id
    WHERE s.deleted IS NULL
), added AS (
    SELECT created::DATE AS day, country, count(*) AS n,
        count(country) FILTER (created IS NOT NULL AND connectivity_status IN ('good', 'moderate'))
            AS connected
    FROM live
    GROUP BY 1, 2
), monitored AS (
    SELECT day, country, count(*) AS n
    FROM (
        SELECT country, (SELECT min(d.created)::DATE FROM school_status d
            WHERE d.cadence = 'daily' AND d.school_id = live.id) AS day
        FROM live
        WHERE known AND list_bool_or([e.rt_registered AND e.deleted IS NULL
            AND e.rt_registration_date::DATE <= DATE '2025-11-02' FOR e IN rt_registrations])
    )
    GROUP BY 1, 2
)
SELECT coalesce(a.day, m.day) AS status_date, coalesce(a.country, m.country) AS country,
    coalesce(a.n, 0) AS schools_added, coalesce(a.connected, 0) AS connected_schools,
    coalesce(m.n, 0) AS realtime_schools
FROM added a FULL JOIN monitored m ON m.day = a.day AND m.country = a.country AND a.connected > 0
