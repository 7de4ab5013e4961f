-- Uses: connectivity_shares, dated_registrations, school_master_enriched
-- Uses: app_measurements, mlab_measurements
WITH feeds(country, iso3_code) AS (
    VALUES ('Brazil', 'BRA'), ('Kenya', 'KEN'), ('Mongolia', 'MNG'),
        ('Saint Vincent and the Grenadines', 'VCT')
)
SELECT *
FROM connectivity_shares
LEFT JOIN (
    SELECT country_name AS country, world_region, telecom_region, continent FROM countries
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY id) = 1
) USING (country)
LEFT JOIN (
    SELECT country, count(DISTINCT school_uid) AS registered_schools,
        min(created_date) AS initial_registration_date
    FROM dated_registrations JOIN school_master_enriched USING (school_uid)
    GROUP BY 1
) USING (country)
LEFT JOIN (
    SELECT country, count(DISTINCT school_uid) AS app_schools FROM app_measurements GROUP BY 1
) USING (country)
LEFT JOIN (
    SELECT country, count(DISTINCT school_id_govt) AS mlab_schools FROM mlab_measurements GROUP BY 1
) USING (country)
LEFT JOIN (
    SELECT country, count(DISTINCT school_uid) AS feed_schools, min(report_date) AS feed_first_date
    FROM qos JOIN feeds USING (iso3_code)
    WHERE iso3_code <> 'MNG' OR provider = 'Mongolia'
    GROUP BY 1
) USING (country)
