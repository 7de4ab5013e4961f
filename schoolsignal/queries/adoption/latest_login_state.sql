SELECT school_uid, is_active, max(created_at) AS latest_registration_attempt,
    bool_or(created_at = newest) IS TRUE AS is_newest
FROM (SELECT *, max(created_at) OVER (PARTITION BY school_uid) AS newest FROM registrations)
GROUP BY 1, 2
