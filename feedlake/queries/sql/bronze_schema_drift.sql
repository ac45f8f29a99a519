-- The JSON types of each endpoint's top-level fields.
-- uses: raw_items
SELECT endpoint, member.key AS field,
    CASE member.type WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN CASE WHEN json_array_length(member.value) = 0 THEN 'empty_array'
            WHEN json_type(member.value, '$[0]') = 'OBJECT' THEN 'object_array' ELSE 'value_array' END
        ELSE 'number' END AS json_type,
    count(*) AS lines, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM raw_items, json_each(item) AS member
GROUP BY ALL
