-- Uses: normalised_tests, school_lookup
SELECT rt_source, date_trunc('month', test_date)::DATE AS test_month,
    trim(client_country, ' ') AS client_country, count(*) AS tests, count(s.school_uid) AS matched,
    count(*) FILTER (if(rt_source = 'App', m.school_uid IS NULL,
        m.school_id_govt IS NULL OR t.client_country IS NULL)) AS missing_key,
    count(*) - count(s.school_uid) - missing_key AS not_found,
    count(s.school_uid) / count(*) AS match_rate, count(DISTINCT s.school_uid) AS matched_schools
FROM normalised_tests t
JOIN measurements m ON m.id = t.measurement_id
LEFT JOIN school_lookup s ON s.school_uid = t.school_uid
GROUP BY 1, 2, 3
