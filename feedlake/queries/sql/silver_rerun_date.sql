-- Each silver partition after its date's first batch and after all of them.
-- uses: accepted_lines
SELECT content_type, ingestion_date, count(*) FILTER (batch_id = first_batch) AS rows_first,
    count(*) AS rows_final, count(DISTINCT id) AS distinct_ids, max(updated_at_ts) AS newest_update
FROM accepted_lines
JOIN (SELECT ingestion_date, min(batch_id) AS first_batch FROM bronze_lines GROUP BY ALL) USING (ingestion_date)
GROUP BY ALL
