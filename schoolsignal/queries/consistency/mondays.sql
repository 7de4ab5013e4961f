SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-11-03', INTERVAL 7 DAY))::DATE
    AS snapshot_date
