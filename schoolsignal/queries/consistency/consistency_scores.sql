-- Uses: app_measurements, consistency_window_metrics
WITH scored AS (
    SELECT *, active_days >= 5 AS data_sufficient,
        if(data_sufficient, active_days * round(quality_pct * 10) / school_weekdays, NULL)
            AS tenths,
        len([bound FOR bound IN [0, 200, 400, 600, 800] IF tenths >= bound])::INT AS band
    FROM consistency_window_metrics
)
SELECT snapshot_date, school_uid, iso3_code, data_sufficient,
    round(tenths) / 10 AS consistency_score,
    ['Minimal', 'Low', 'Moderate', 'Good', 'Excellent'][band] AS classification,
    band AS classification_rank,
    if(data_sufficient, row_number() OVER (
        PARTITION BY snapshot_date, iso3_code ORDER BY round(tenths) DESC, school_uid), NULL)::INT
        AS country_rank,
    ['None', 'Low', 'Moderate', 'High'][len([n FOR n IN [0, 1, 3, 11] IF manual_count >= n])]
        AS manual_engagement,
    (SELECT min(test_date) = max(test_date) FROM app_measurements t
        WHERE t.school_uid = scored.school_uid AND is_weekday AND local_hour BETWEEN 8 AND 16)
        AS is_one_shot
FROM scored
