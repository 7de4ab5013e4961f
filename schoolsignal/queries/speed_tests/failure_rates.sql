-- Uses: measurement_data, valid_test_checker
SELECT t.iso3_code, t.rt_source, t.app_version, count(*) AS tests,
    count(*) FILTER (pass_fail_overall = 'fail') AS failed_tests,
    count(*) FILTER ('fail' IN (s2c_is_complete, c2s_is_complete)) AS incomplete_tests,
    count(*) FILTER ('fail' IN (s2c_is_small, c2s_is_small)) AS small_tests,
    count(*) FILTER ('fail' IN (s2c_is_short, c2s_is_short)) AS short_tests,
    count(*) FILTER ('fail' IN (s2c_is_long, c2s_is_long)) AS long_tests,
    failed_tests / tests AS failure_rate,
    count(DISTINCT t.school_uid) FILTER (pass_fail_overall = 'fail') AS failing_schools
FROM measurement_data t JOIN valid_test_checker USING (measurement_id)
GROUP BY 1, 2, 3
