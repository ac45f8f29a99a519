-- The trend fact after the whole chain; topic_name is null where a stored key has no member.
-- uses: final_items
SELECT date_key, topic_name, coalesce(incoming, items_count) AS items_count
FROM (SELECT * FROM fact_trends_daily LEFT JOIN dim_topic USING (topic_key))
FULL JOIN (
    SELECT date_key, topic AS topic_name, count(*) AS incoming FROM final_items WHERE date_key IS NOT NULL GROUP BY ALL
) USING (date_key, topic_name)
