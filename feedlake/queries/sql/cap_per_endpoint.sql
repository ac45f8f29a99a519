-- The first 300 entries of each run and endpoint.
-- uses: page_items
SELECT run_id, endpoint,
    (row_number() OVER (PARTITION BY run_id, endpoint ORDER BY page_id, position))::INTEGER AS arrival_no,
    page_id, position, item_id
FROM page_items
QUALIFY arrival_no <= 300
