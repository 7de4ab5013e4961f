SELECT m.id AS measurement_id, p.id AS ping_id, p.is_connected, p.latency AS ping_latency,
    (epoch_us(m.created_at) - epoch_us(p.checked_at)) / 1e6 AS ping_age_seconds
FROM measurements m
LEFT JOIN pings p ON p.school_uid = m.school_uid AND p.browser_id = m.browser_id
    AND epoch_us(m.created_at) - epoch_us(p.checked_at) BETWEEN 0 AND 1800000000
WHERE m.test_source = 'App'
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY p.checked_at DESC, p.id DESC) = 1
