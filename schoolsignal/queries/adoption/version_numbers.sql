SELECT app_version, parts[1] AS major, parts[2] AS minor, parts[3] AS patch
FROM (
    SELECT DISTINCT app_version,
        [try_cast(regexp_extract(part, '^\d{1,9}$') AS INT)
            FOR part IN string_split(app_version, '.')] AS parts
    FROM measurements
)
