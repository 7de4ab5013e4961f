SELECT * FROM country_timezones
WHERE zone_name IN (SELECT name FROM pg_timezone_names())
