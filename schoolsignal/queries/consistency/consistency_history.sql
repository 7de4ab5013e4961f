-- Uses: consistency_window_metrics, consistency_scores
WITH compared AS (
    SELECT s.*, p.snapshot_date AS prev_snapshot_date,
        p.consistency_score AS prev_consistency_score, p.classification AS prev_classification,
        p.classification_rank AS prev_classification_rank, p.country_rank AS prev_country_rank,
        round(10 * (s.consistency_score - p.consistency_score)) / 10 AS score_delta,
        p.country_rank - s.country_rank AS country_rank_delta,
        (score_delta <= -10)::INT + 2 * (s.classification_rank < p.classification_rank)::INT
            AS decline
    FROM consistency_scores s
    ASOF LEFT JOIN consistency_scores p
        ON p.school_uid = s.school_uid AND p.snapshot_date < s.snapshot_date
)
SELECT m.*, c.* EXCLUDE (snapshot_date, school_uid, iso3_code, decline),
    (decline > 0) IS TRUE AS deterioration_flag,
    ['Score drop >=10pts', 'Band downgrade', 'Score drop >=10pts; Band downgrade'][decline]
        AS deterioration_reason,
    ['Score drop', 'Band drop', 'both'][decline] AS deterioration_reason_short,
    (score_delta > 0 AND score_delta = max(score_delta) OVER league) IS TRUE AS is_biggest_gainer,
    (score_delta < 0 AND score_delta = min(score_delta) OVER league) IS TRUE AS is_biggest_decliner
FROM consistency_window_metrics m
JOIN compared c ON c.snapshot_date = m.snapshot_date AND c.school_uid = m.school_uid
WINDOW league AS (PARTITION BY m.snapshot_date, m.iso3_code)
