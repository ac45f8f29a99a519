-- Silver as the batch job writes it.
-- uses: accepted_lines
SELECT * EXCLUDE (published_at, batch_id, line) FROM accepted_lines
