-- Uses: window_days, consistency_window_metrics, consistency_scores
WITH legacy AS (
    SELECT snapshot_date, school_uid,
        count(*) * round(500 * sum(least(n, 2)) / count(*)) / max(school_weekdays) AS tenths
    FROM window_days JOIN consistency_window_metrics USING (snapshot_date, school_uid)
    GROUP BY 1, 2
)
SELECT snapshot_date, iso3_code,
    ['Minimal', 'Low', 'Moderate', 'Good', 'Excellent'][least(floor(tenths / 200), 4)::INT + 1]
        AS legacy_class,
    classification AS current_class, count(*) AS schools,
    avg(round(tenths) / 10) AS mean_legacy_score, avg(consistency_score) AS mean_current_score
FROM consistency_scores JOIN legacy USING (snapshot_date, school_uid)
WHERE data_sufficient
GROUP BY 1, 2, 3, 4
