WITH weeks AS (
    SELECT school_id, iso_year, iso_week, connectivity AS online
    FROM school_status
    WHERE cadence = 'weekly' AND deleted IS NULL AND connectivity IS NOT NULL
        AND iso_year IS NOT NULL AND iso_week IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY school_id, iso_year, iso_week)
), compared AS (
    SELECT *, lag(online) OVER (PARTITION BY school_id ORDER BY iso_year, iso_week) AS was_online
    FROM weeks
)
SELECT country_name AS country, iso_year, iso_week, count(*) AS schools_rated,
    count(*) FILTER (online) AS connected_schools,
    count(*) FILTER (online > was_online) AS came_online,
    count(*) FILTER (online < was_online) AS went_offline
FROM compared JOIN schools s ON s.id = school_id LEFT JOIN countries c ON c.id = s.country_id
WHERE s.deleted IS NULL
GROUP BY 1, 2, 3
