-- The counters of each run and endpoint.
-- uses: page_items, classify_changes
SELECT run_id, endpoint,
    count(position) AS fetched,
    count(reject_reason) AS rejected,
    count(*) FILTER (decision = 'new') AS "new",
    count(*) FILTER (decision = 'updated') AS updated,
    count(*) FILTER (decision = 'skipped') AS skipped,
    count(*) FILTER (decision <> 'skipped') AS bronze_written
FROM (SELECT DISTINCT run_id, unnest(['articles', 'blogs', 'reports', endpoint]) AS endpoint FROM feed_pages)
LEFT JOIN page_items USING (run_id, endpoint)
LEFT JOIN (SELECT page_id, position, decision FROM classify_changes) USING (page_id, position)
GROUP BY ALL
