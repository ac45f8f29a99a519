-- The plain load, less the stale counts.
-- uses: warehouse_load, prune_stale_trends, items
SELECT table_name, rows_before, inserted, matched, deleted, rows_after - deleted AS rows_after,
    if(is_counts, (SELECT coalesce(sum(items_count), 0)::BIGINT FROM fact_trends_daily), NULL) AS items_before,
    if(is_counts, (SELECT count(date_key) FROM items), NULL) AS items_after
FROM (
    SELECT *, table_name = 'fact_trends_daily' AS is_counts,
        if(table_name = 'fact_trends_daily', (SELECT count(*) FROM prune_stale_trends), 0) AS deleted
    FROM warehouse_load
)
