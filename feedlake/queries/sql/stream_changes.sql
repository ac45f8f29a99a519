-- However the pages are batched, the decisions are those of one pass.
-- uses: classify_changes
SELECT * FROM classify_changes
