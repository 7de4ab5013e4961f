SELECT *, students_discrepancy::INT + electricity_discrepancy::INT + year_out_of_range::INT
    + bad_position::INT + repeated_govt_id::INT AS flag_count
FROM (
    SELECT school_uid, iso3_code,
        coalesce(num_students > pop_within_1km, false) AS students_discrepancy,
        coalesce(trim(electricity_availability, ' ') ILIKE 'no'
            AND trim(connectivity, ' ') ILIKE 'yes', false) AS electricity_discrepancy,
        coalesce(school_establishment_year < 1000 OR school_establishment_year > 2025, false)
            AS year_out_of_range,
        latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90
            OR longitude NOT BETWEEN -180 AND 180 OR (latitude = 0 AND longitude = 0)
            AS bad_position,
        count(school_id_govt) OVER (PARTITION BY iso3_code, school_id_govt) > 1 AS repeated_govt_id
    FROM school_master
)
