-- Each raw line that is not blank, with its id, update instant and any reason to refuse it.
-- uses: raw_items, instants
SELECT raw_items.*,
    CASE WHEN regexp_full_match(item ->> 'id', '-?\d+') THEN try_cast(item ->> 'id' AS BIGINT) END AS id,
    instant AS updated_at_ts,
    CASE WHEN item IS NULL THEN 'bad_json' WHEN id IS NULL THEN 'bad_id'
        WHEN (item ->> 'updated_at') <> '' AND instant IS NULL THEN 'bad_updated_at' END AS reason
FROM raw_items LEFT JOIN instants ON time_text = (item ->> 'updated_at')
