SELECT country_code, max(commit_version) AS max_version,
    max(committed_at) AS max_date, min(committed_at) AS min_date
FROM master_history
GROUP BY country_code
