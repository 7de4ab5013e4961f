-- Uses: measurement_data
WITH weeks AS (
    SELECT school_uid, date_trunc('week', test_date)::DATE AS week_start, isp_asn,
        avg(download_speed) AS speed
    FROM measurement_data
    WHERE school_uid IS NOT NULL AND test_date IS NOT NULL AND isp_asn IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY 1 = row_number() OVER (
        PARTITION BY school_uid, week_start ORDER BY count(*) DESC, isp_asn)
)
SELECT later.school_uid, later.week_start, earlier.week_start AS previous_week,
    earlier.isp_asn AS old_asn, later.isp_asn AS new_asn,
    earlier.speed AS old_download, later.speed AS new_download
FROM weeks later
ASOF JOIN weeks earlier
    ON earlier.school_uid = later.school_uid AND earlier.week_start < later.week_start
WHERE earlier.isp_asn <> later.isp_asn
