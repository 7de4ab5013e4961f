WITH RECURSIVE placed AS (
    SELECT school_uid, iso3_code, radians(latitude) AS lat, radians(longitude) AS lon
    FROM school_master
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND (latitude <> 0 OR longitude <> 0)
), links AS MATERIALIZED (
    SELECT a.school_uid AS one, b.school_uid AS other
    FROM placed a JOIN placed b USING (iso3_code)
    WHERE 2 * 6371000 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 100
    UNION
    SELECT a.school_uid, b.school_uid
    FROM school_master a JOIN school_master b USING (iso3_code, school_id_govt)
    WHERE school_id_govt <> ''
), reached(school_uid, iso3_code, member) AS (
    SELECT school_uid, iso3_code, school_uid FROM school_master
    UNION
    SELECT school_uid, iso3_code, other FROM reached JOIN links ON one = member
)
SELECT school_uid, iso3_code, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY ALL
