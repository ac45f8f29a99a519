-- The state after all valid entries.
-- uses: page_items
SELECT endpoint, item_id, greatest(held, fetched) AS updated_at,
    CASE WHEN is_stored IS NULL THEN 'inserted'
        WHEN held IS DISTINCT FROM greatest(held, fetched) THEN 'raised'
        ELSE 'unchanged' END AS change
FROM (SELECT endpoint, item_id, make_timestamp(epoch_us(updated_at)) AS held, true AS is_stored FROM ingest_state)
FULL JOIN (
    SELECT endpoint, item_id, max(updated_at) AS fetched FROM page_items WHERE reject_reason IS NULL GROUP BY ALL
) USING (endpoint, item_id)
