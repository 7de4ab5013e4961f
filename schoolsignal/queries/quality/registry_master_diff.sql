-- Uses: school_lookup
SELECT school_uid,
    coalesce(one_sided, if(differing = [], 'same', 'differs')) AS sync_status,
    if(sync_status = 'differs', array_to_string(differing, ','), NULL) AS differing_fields,
    registry_name, master_name
FROM (
    SELECT school_uid, r.school_name AS registry_name, m.school_name AS master_name,
        if(m.iso3_code IS NULL, 'registry only', if(r.school_row_id IS NULL, 'master only', NULL))
            AS one_sided,
        list_where(['iso3_code', 'school_id_govt', 'school_name', 'admin1', 'admin2'], [
            r.iso3_code IS DISTINCT FROM m.iso3_code,
            r.school_id_govt IS DISTINCT FROM m.school_id_govt,
            lower(trim(r.school_name, ' ')) IS DISTINCT FROM lower(trim(m.school_name, ' ')),
            r.admin1 IS DISTINCT FROM m.admin1, r.admin2 IS DISTINCT FROM m.admin2]) AS differing
    FROM school_lookup r FULL JOIN school_master m USING (school_uid)
)
