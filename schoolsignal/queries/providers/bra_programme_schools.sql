WITH master AS (
    SELECT * FROM school_master WHERE iso3_code = 'BRA'
), funding AS (
    SELECT * FROM school_lists WHERE list_name = 'funding'
)
SELECT coalesce(m.school_uid, f.school_uid) AS school_uid, m.school_uid IS NOT NULL AS in_master,
    coalesce(max(m.school_id_govt), max(f.school_id_govt)) AS school_id_govt,
    coalesce(max(m.school_name), max(f.school_name)) AS school_name,
    admin1, admin2, connectivity, num_students,
    if(num_students > 0,
        ['1-100', '101-200', '201-300', '300+'][least(ceil(num_students / 100), 4)::INT],
        'Unknown') AS student_band,
    coalesce(download_speed_benchmark, 50) AS download_speed_benchmark,
    coalesce(max(fund_tax_exempt), 'FALSE') AS fund_tax_exempt,
    coalesce(max(fund_install), 'FALSE') AS fund_install
FROM master m FULL JOIN funding f ON f.school_id_govt = m.school_id_govt
WHERE m.school_uid IS NOT NULL
    OR (f.school_uid IS NOT NULL AND f.school_uid NOT IN (SELECT school_uid FROM master))
GROUP BY ALL
