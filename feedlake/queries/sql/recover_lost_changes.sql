-- The entries that are changes against the lake itself, beside the audit of the stored state.
-- uses: lake_state, state_lake_audit, classify_changes
SELECT endpoint, item_id, finding, coalesce(lines, 0) AS landed_lines, coalesce(recovered, 0) AS recovered_lines,
    stored AS stored_updated_at, greatest(lake_updated_at, newest) AS final_updated_at,
    in_state IS NOT NULL AND (
        in_lake IS NULL AND lines IS NULL
        OR coalesce(greatest(lake_updated_at, newest), '-infinity') < coalesce(stored, '-infinity')
    ) AS still_missing
FROM (SELECT endpoint, item_id, finding FROM state_lake_audit)
FULL JOIN (
    SELECT endpoint, item_id, count(*) AS lines, count(*) FILTER (decision = 'skipped') AS recovered,
        max(updated_at) AS newest
    FROM (
        SELECT * FROM classify_changes LEFT JOIN lake_state USING (endpoint, item_id)
        WINDOW earlier AS (
            PARTITION BY endpoint, item_id ORDER BY page_id, position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
        QUALIFY in_lake IS NULL AND count(*) OVER earlier = 0
            OR updated_at > greatest(lake_updated_at, max(updated_at) OVER earlier, '-infinity'::TIMESTAMP)
    )
    GROUP BY ALL
) USING (endpoint, item_id)
LEFT JOIN lake_state USING (endpoint, item_id)
LEFT JOIN (
    SELECT endpoint, item_id, make_timestamp(epoch_us(updated_at)) AS stored, true AS in_state FROM ingest_state
) USING (endpoint, item_id)
