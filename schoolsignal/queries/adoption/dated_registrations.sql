SELECT *,
    if(created LIKE '0000%', NULL, try_cast(regexp_extract(created, '^\d{4}-\d\d-\d\d') AS DATE))
        AS created_date
FROM registrations
