-- The refused lines.
-- uses: checked_lines
SELECT batch_id, endpoint, ingestion_date, line, reason FROM checked_lines WHERE reason IS NOT NULL
