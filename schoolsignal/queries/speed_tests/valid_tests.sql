-- Uses: measurement_data, valid_test_checker
SELECT * FROM measurement_data
WHERE download_speed >= 0 AND measurement_id IN (
    SELECT measurement_id FROM valid_test_checker WHERE pass_fail_overall = 'pass')
