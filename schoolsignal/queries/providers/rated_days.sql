-- Uses: bra_daily
SELECT * FROM bra_daily
WHERE school_uid IS NOT NULL AND report_date IS NOT NULL AND speed_download_mean IS NOT NULL
    AND download_speed_benchmark IS NOT NULL
