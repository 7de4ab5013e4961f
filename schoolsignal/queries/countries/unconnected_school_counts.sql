SELECT country_name AS country, count(*) FILTER (connectivity_status = 'no') AS not_connected,
    count(*) - not_connected AS unknown_status
FROM schools s LEFT JOIN countries c ON c.id = s.country_id
WHERE deleted IS NULL AND connectivity_status IN ('no', 'unknown')
GROUP BY 1
