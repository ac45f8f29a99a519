-- Every entry with its identity or the reason it has none.
-- uses: raw_entries, instants
SELECT page_id, position, run_id, endpoint,
    CASE WHEN regexp_full_match(entry ->> 'id', '-?\d+') THEN try_cast(entry ->> 'id' AS BIGINT) END AS item_id,
    instant AS updated_at,
    CASE WHEN item_id IS NULL THEN 'bad_id'
        WHEN (entry ->> 'updated_at') <> '' AND instant IS NULL THEN 'bad_updated_at' END AS reject_reason,
    entry::VARCHAR AS payload
FROM raw_entries LEFT JOIN instants ON time_text = (entry ->> 'updated_at')
