WITH regions(area, world_region, telecom_region, continent) AS (
    VALUES ('africa', 'Eastern and Southern Africa', 'Africa', 'Africa'),
        ('americas', 'Latin America and Caribbean', 'The Americas', 'South America'),
        ('europe', 'Eastern Europe and Central Asia', 'Europe', 'Europe')
), corrected(iso3_code, country, area) AS (
    VALUES ('AGO', 'Angola', 'africa'), ('ALB', 'Albania', 'europe'),
        ('DJI', 'Djibouti', 'africa'), ('MNE', 'Montenegro', 'europe'),
        ('NAM', 'Namibia', 'africa'), ('SWZ', 'Eswatini', 'africa'),
        ('TCA', 'Turks and Caicos Islands', 'americas'), ('URY', 'Uruguay', 'americas')
), geography AS (
    SELECT * FROM (
        SELECT NULL AS id, iso3_code, country, world_region, telecom_region, continent
        FROM corrected JOIN regions USING (area)
        UNION ALL
        SELECT id, iso3_format, country_name, world_region, telecom_region, continent
        FROM countries
    )
    QUALIFY row_number() OVER (PARTITION BY iso3_code ORDER BY id NULLS FIRST) = 1
), commits AS (
    SELECT upper(country_code) AS iso3_code, max(commit_version) AS master_latest_version,
        min(committed_at) AS master_first_updated, max(committed_at) AS master_last_updated
    FROM master_history
    GROUP BY ALL
)
SELECT m.school_uid, m.iso3_code, g.* EXCLUDE (id, iso3_code),
    m.* EXCLUDE (school_uid, iso3_code), c.* EXCLUDE (iso3_code)
FROM school_master m
LEFT JOIN geography g ON g.iso3_code = m.iso3_code
LEFT JOIN commits c ON c.iso3_code = m.iso3_code
