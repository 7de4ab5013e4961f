SELECT id AS measurement_id, min(id) OVER same_test AS original_id,
    count(*) OVER same_test AS copies, test_source, school_uid, browser_id, created_at
FROM measurements
WHERE created_at IS NOT NULL
WINDOW same_test AS (
    PARTITION BY test_source, school_uid, school_id_govt, browser_id, created_at, download, upload)
QUALIFY measurement_id > original_id
