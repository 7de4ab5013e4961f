-- Uses: usable_timezones
SELECT s.school_uid, s.id AS school_row_id, s.external_id AS school_id_govt, s.school_name,
    s.admin_1_name AS admin1, s.admin_2_name AS admin2, c.country_name AS country,
    c.iso2 AS iso2_code, upper(trim(c.iso3_format, ' ')) AS iso3_code,
    coalesce(
        (SELECT min(zone_name) FROM usable_timezones z WHERE z.iso3 = c.iso3_format),
        (SELECT min(zone_name) FROM usable_timezones z
            WHERE lower(z.country_name) = lower(c.country_name)),
        'UTC') AS zone_name
FROM schools s
LEFT JOIN countries c ON c.id = s.country_id
WHERE s.id IN (
    SELECT min(id) FROM schools WHERE deleted IS NULL AND school_uid IS NOT NULL
    GROUP BY school_uid)
