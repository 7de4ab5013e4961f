WITH RECURSIVE identifiers AS (
    SELECT user_id, unnest(['hardware', 'address']) AS kind,
        lower(trim(unnest([device_hardware_id, mac_address]), ' ')) AS identifier
    FROM registrations
    WHERE user_id <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM identifiers a JOIN identifiers b USING (kind, identifier)
    WHERE identifier NOT IN ('', '00:00:00:00:00:00')
), reached(user_id, member) AS (
    SELECT user_id, user_id FROM identifiers
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = member
)
SELECT reached.user_id, min(member) AS cluster_id, count(DISTINCT member) AS cluster_size,
    count(DISTINCT r.school_uid) AS cluster_schools
FROM reached JOIN registrations r ON r.user_id = member
GROUP BY 1
