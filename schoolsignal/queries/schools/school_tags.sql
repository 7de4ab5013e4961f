SELECT school_uid,
    max(tag) FILTER (list_name = 'canton') AS canton,
    max(tag) FILTER (list_name = 'credit') AS credit_status,
    max(tag) FILTER (list_name = 'province') AS province,
    max(spellings) > 1 AS has_conflict
FROM (
    SELECT school_uid, list_name, max(tag_value) AS tag, count(DISTINCT tag_value) AS spellings
    FROM school_lists
    WHERE school_uid IS NOT NULL AND list_name IN ('canton', 'credit', 'province')
    GROUP BY ALL
)
GROUP BY school_uid
