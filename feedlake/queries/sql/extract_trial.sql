-- The counters when only the first 300 entries of each run and endpoint are decided.
-- uses: page_items, cap_per_endpoint
WITH taken AS (
    SELECT page_items.* FROM page_items SEMI JOIN cap_per_endpoint USING (page_id, position)
), outcomes AS (
    SELECT run_id, endpoint, 'rejected' AS outcome FROM taken WHERE reject_reason IS NOT NULL
    UNION ALL
    SELECT run_id, e.endpoint,
        CASE WHEN s.item_id IS NULL AND count(*) OVER earlier = 0 THEN 'new'
            WHEN e.updated_at > greatest(
                make_timestamp(epoch_us(s.updated_at)), max(e.updated_at) OVER earlier, '-infinity'::TIMESTAMP
            ) THEN 'updated'
            ELSE 'skipped' END
    FROM taken e LEFT JOIN ingest_state s ON s.endpoint = e.endpoint AND s.item_id = e.item_id
    WHERE reject_reason IS NULL
    WINDOW earlier AS (
        PARTITION BY e.endpoint, e.item_id ORDER BY page_id, position
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT run_id, endpoint,
    count(outcome) AS fetched,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'new') AS "new",
    count(*) FILTER (outcome = 'updated') AS updated,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome IN ('new', 'updated')) AS bronze_written
FROM (SELECT DISTINCT run_id, unnest(['articles', 'blogs', 'reports', endpoint]) AS endpoint FROM feed_pages)
LEFT JOIN outcomes USING (run_id, endpoint)
GROUP BY ALL
