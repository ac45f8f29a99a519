-- Stored daily counts, summed per month and topic.
SELECT year, month, topic_name, sum(items_count)::BIGINT AS total_items
FROM fact_trends_daily JOIN dim_date USING (date_key) JOIN dim_topic USING (topic_key)
GROUP BY ALL
