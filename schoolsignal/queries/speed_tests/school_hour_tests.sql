-- Uses: measurement_data
SELECT * FROM measurement_data WHERE is_weekday AND local_hour BETWEEN 8 AND 16
