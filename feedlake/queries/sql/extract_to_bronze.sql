-- The entries that are landed.
-- uses: raw_entries, classify_changes
SELECT c.endpoint, item_id, updated_at, run_date AS ingestion_date, run_id,
    entry ->> 'title' AS title, entry::VARCHAR AS line
FROM classify_changes c JOIN raw_entries USING (page_id, position)
WHERE decision <> 'skipped'
