WITH counts AS (
    SELECT c.country_name AS country, count(DISTINCT school_uid) AS mapped_schools,
        if(count(w.id) = 0 OR c.country_name IS NULL, NULL, [
            count(DISTINCT school_uid) FILTER (w.id IS NOT NULL
                AND connectivity_status IN ('good', 'moderate')),
            count(DISTINCT school_uid) FILTER (connectivity_status = 'no' AND NOT connectivity),
            count(DISTINCT school_uid) FILTER (w.id IS NOT NULL
                AND connectivity_status = 'unknown' AND connectivity IS NULL)]) AS n
    FROM schools s
    JOIN countries c ON c.id = s.country_id
    LEFT JOIN school_status w
        ON w.cadence = 'weekly' AND w.id = s.last_weekly_status_id AND w.school_id = s.id
    WHERE s.deleted IS NULL
    GROUP BY c.country_name
)
SELECT country, mapped_schools, n[1] AS connected_schools, pct[1] AS connected_pct,
    n[2] AS not_connected_schools, pct[2] AS not_connected_pct,
    n[3] AS unknown_schools, pct[3] AS unknown_pct
FROM (SELECT *, [round(10000 * k / nullif(mapped_schools, 0)) / 100 FOR k IN n] AS pct FROM counts)
