-- Uses: registered_schools
SELECT ['world', 'country', 'admin1', 'admin2'][depth] AS area_level,
    if(depth > 1, iso3_code, NULL) AS iso3_code, if(depth > 2, admin1, NULL) AS admin1,
    if(depth > 3, admin2, NULL) AS admin2,
    count(*) AS schools, count(*) FILTER (connected) AS connected_schools,
    sum(if(num_students > 0, num_students, 0))::BIGINT AS students,
    sum(if(num_students > 0 AND connected, num_students, 0))::BIGINT AS connected_students,
    count(*) FILTER (registered = 'Yes') AS app_registered,
    count(*) FILTER (sending_data = 'Yes') AS app_sending,
    count(*) FILTER (install_status = 'live') AS app_live
FROM (
    SELECT r.*, m.num_students, lower(trim(m.connectivity, ' ')) = 'yes' AS connected,
        unnest([1, 2, 3, 4]) AS depth
    FROM registered_schools r JOIN school_master m ON m.school_uid = r.school_uid
)
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'world', NULL, NULL, NULL, 0, 0, 0, 0, 0, 0, 0 WHERE NOT EXISTS (FROM school_master)
