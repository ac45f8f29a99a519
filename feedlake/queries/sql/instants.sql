-- Every readable time text in the dataset, with its UTC instant.
-- uses: raw_entries, raw_items, union_endpoints
SELECT time_text,
    try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - to_minutes(CASE WHEN regexp_matches(time_text, '[+-]\d\d:\d\d$')
            THEN if(time_text[-6] = '-', -1, 1) * (time_text[-5:-4]::INT * 60 + time_text[-2:]::INT)
            ELSE 0 END) AS instant
FROM (
    SELECT unnest([entry ->> 'updated_at', entry ->> 'published_at']) AS time_text FROM raw_entries
    UNION SELECT unnest([item ->> 'updated_at', item ->> 'published_at']) FROM raw_items
    UNION SELECT unnest([updated_at, published_at]) FROM union_endpoints
)
WHERE regexp_full_match(time_text,
    '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)?)?')
