-- Uses: school_hour_tests
SELECT school_uid, attribute,
    (row_number() OVER (
        PARTITION BY school_uid, attribute ORDER BY count(*) DESC, attribute_value))::INT
        AS value_rank,
    attribute_value, count(*) AS tests
FROM (
    SELECT school_uid, unnest(['source', 'server', 'isp', 'asn']) AS attribute,
        unnest([rt_source, server_location, isp_name, isp_asn]) AS attribute_value
    FROM school_hour_tests
)
WHERE attribute_value IS NOT NULL
GROUP BY school_uid, attribute, attribute_value
QUALIFY value_rank <= 5
