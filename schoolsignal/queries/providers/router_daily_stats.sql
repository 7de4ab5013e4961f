SELECT iso3_code, school_uid, school_id_govt, report_date, count(*) AS num_measurements,
    min(speed_download) AS speed_download_min, avg(speed_download) AS speed_download_mean,
    max(speed_download) AS speed_download_max, stddev_samp(speed_download) AS speed_download_stdev,
    min(speed_upload) AS speed_upload_min, avg(speed_upload) AS speed_upload_mean,
    max(speed_upload) AS speed_upload_max, stddev_samp(speed_upload) AS speed_upload_stdev,
    sum(COLUMNS('^.*_traffic$')) / 1024 AS "\0_sum"
FROM qos_raw
GROUP BY 1, 2, 3, 4
