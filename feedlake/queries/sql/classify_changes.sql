-- Each valid entry against the stored state and the entries before it.
-- uses: page_items
SELECT page_id, position, e.endpoint, e.item_id, e.updated_at,
    CASE WHEN s.item_id IS NULL AND count(*) OVER earlier = 0 THEN 'new'
        WHEN e.updated_at > greatest(
            make_timestamp(epoch_us(s.updated_at)), max(e.updated_at) OVER earlier, '-infinity'::TIMESTAMP
        ) THEN 'updated'
        ELSE 'skipped' END AS decision
FROM page_items e LEFT JOIN ingest_state s ON s.endpoint = e.endpoint AND s.item_id = e.item_id
WHERE reject_reason IS NULL
WINDOW earlier AS (
    PARTITION BY e.endpoint, e.item_id ORDER BY page_id, position
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
