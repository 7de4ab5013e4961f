SELECT iso3_code, school_uid, school_id_govt, report_date, provider,
    sum(sample_count)::BIGINT AS num_measurements,
    min(speed_download_min) AS speed_download_min, avg(speed_download_mean) AS speed_download_mean,
    max(speed_download_max) AS speed_download_max, min(speed_upload_min) AS speed_upload_min,
    avg(speed_upload_mean) AS speed_upload_mean, max(speed_upload_max) AS speed_upload_max,
    sum(COLUMNS('^.*_traffic_sum$')) / 1024 AS "\0"
FROM qos
GROUP BY 1, 2, 3, 4, 5
