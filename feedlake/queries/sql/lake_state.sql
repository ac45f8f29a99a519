-- The newest update of each item in silver and the raw lines.
-- uses: versions
SELECT content_type AS endpoint, id AS item_id, max(updated_at_ts) AS lake_updated_at, true AS in_lake
FROM versions WHERE origin <> 'pages' GROUP BY ALL
