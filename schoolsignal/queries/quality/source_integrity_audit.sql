WITH live AS (
    SELECT school_uid FROM schools WHERE deleted IS NULL
), passing(table_name, check_name, rows_checked, rows_passed) AS (
    SELECT 'measurements', 'unknown_school', count(*),
        count(*) FILTER (school_uid IN (FROM live)) FROM measurements
    UNION ALL SELECT 'pings', 'unknown_school', count(*),
        count(*) FILTER (school_uid IN (FROM live)) FROM pings
    UNION ALL SELECT 'registrations', 'unknown_school', count(*),
        count(*) FILTER (school_uid IN (FROM live)) FROM registrations
    UNION ALL SELECT 'qos', 'unknown_school', count(*),
        count(*) FILTER (school_uid IN (SELECT school_uid FROM school_master)) FROM qos
    UNION ALL SELECT 'qos_raw', 'unknown_school', count(*),
        count(*) FILTER (school_uid IN (SELECT school_uid FROM school_master)) FROM qos_raw
    UNION ALL SELECT 'school_status', 'unknown_school', count(*),
        count(*) FILTER (school_id IN (SELECT id FROM schools)) FROM school_status
    UNION ALL SELECT 'schools', 'unknown_country', count(*),
        count(*) FILTER (country_id IN (SELECT id FROM countries)) FROM schools
    UNION ALL SELECT 'schools', 'broken_pointer', count(*),
        count(*) FILTER (last_weekly_status_id IS NULL OR last_weekly_status_id IN (
            SELECT w.id FROM school_status w WHERE w.cadence = 'weekly' AND w.school_id = s.id))
        FROM schools s
    UNION ALL SELECT 'pings', 'repeated_key', count(*),
        count(DISTINCT app_local_uuid) + count(*) FILTER (app_local_uuid IS NULL) FROM pings
    UNION ALL SELECT 'measurements', 'repeated_key', count(*),
        count(DISTINCT (browser_id, created_at)) FILTER (keyed) + count(*) FILTER (NOT keyed)
        FROM (SELECT *, browser_id IS NOT NULL AND created_at IS NOT NULL keyed FROM measurements)
    UNION ALL SELECT 'schools', 'repeated_key', count(*),
        count(DISTINCT school_uid) FILTER (keyed) + count(*) FILTER (NOT keyed)
        FROM (SELECT *, school_uid IS NOT NULL AND deleted IS NULL AS keyed FROM schools)
    UNION ALL SELECT 'school_master', 'repeated_key', count(*),
        count(DISTINCT (iso3_code, school_id_govt)) FILTER (keyed) + count(*) FILTER (NOT keyed)
        FROM (SELECT *, school_id_govt IS NOT NULL AS keyed FROM school_master)
)
SELECT table_name, check_name, rows_checked, rows_checked - rows_passed AS rows_failed FROM passing
