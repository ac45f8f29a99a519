-- Items whose newest update differs between the state and the lake.
-- uses: versions
SELECT endpoint, item_id,
    CASE WHEN in_lake IS NULL THEN 'not_landed' WHEN in_state IS NULL THEN 'not_in_state'
        WHEN state_updated_at > coalesce(lake_updated_at, '-infinity') THEN 'state_ahead'
        WHEN lake_updated_at > coalesce(state_updated_at, '-infinity') THEN 'state_behind' END AS finding,
    state_updated_at, lake_updated_at
FROM (
    SELECT endpoint, item_id, make_timestamp(epoch_us(updated_at)) AS state_updated_at, true AS in_state
    FROM ingest_state
)
FULL JOIN (
    SELECT content_type AS endpoint, id AS item_id, max(updated_at_ts) AS lake_updated_at, true AS in_lake
    FROM versions WHERE origin <> 'pages' GROUP BY ALL
) USING (endpoint, item_id)
WHERE finding IS NOT NULL
