-- The snapshots that have a list of sites.
-- uses: metadata_snapshot
SELECT ingestion_date, list_distinct(payload ->> '$.news_sites[*]') AS sites
FROM metadata_snapshot WHERE json_type(payload, '$.news_sites') = 'ARRAY'
