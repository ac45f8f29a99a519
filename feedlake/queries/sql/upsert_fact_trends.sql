-- The named trend facts after an upsert of gold.
-- uses: items
SELECT date_key, topic_name,
    CASE WHEN incoming IS NULL THEN 'kept' WHEN stored_count IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    stored_count, coalesce(incoming, stored_count) AS items_count
FROM (SELECT date_key, topic_name, items_count AS stored_count FROM fact_trends_daily JOIN dim_topic USING (topic_key))
FULL JOIN (
    SELECT date_key, topic AS topic_name, count(*) AS incoming FROM items WHERE date_key IS NOT NULL GROUP BY ALL
) USING (date_key, topic_name)
