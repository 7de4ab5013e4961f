-- Uses: normalised_tests
WITH tests AS (
    SELECT t.*, regexp_extract(detected_isp_raw, '^(AS\d+)( |$)', 1) AS token,
        if(rt_source = 'App', t.school_uid, (
            SELECT min(m.school_uid) FROM school_master m
            WHERE m.school_id_govt = t.school_id_govt AND m.iso3_code = t.iso3_code)) AS master_uid
    FROM normalised_tests t
)
SELECT t.* EXCLUDE (token, master_uid), m.admin1, m.admin2,
    nullif(trim(substr(detected_isp_raw, length(token) + 1), ' '), '') AS isp_name,
    coalesce(detected_isp_asn, nullif(token, '')) AS isp_asn
FROM tests t
LEFT JOIN school_master m ON m.school_uid = t.master_uid
