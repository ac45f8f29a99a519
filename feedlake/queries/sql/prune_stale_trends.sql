-- Stored counts of a day and topic that no item has.
-- uses: items
SELECT f.date_key, topic_key, topic_name, items_count
FROM fact_trends_daily f LEFT JOIN dim_topic USING (topic_key)
ANTI JOIN items ON items.date_key = f.date_key AND items.topic = topic_name
