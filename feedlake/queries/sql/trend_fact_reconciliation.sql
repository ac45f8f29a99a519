-- Stored counts that differ from the number of content facts.
SELECT date_key, topic_key, items_count AS trend_items, coalesce(facts, 0) AS content_items,
    coalesce(items_count, 0) - content_items AS difference
FROM fact_trends_daily
FULL JOIN (SELECT date_key, topic_key, count(*) AS facts FROM fact_content GROUP BY ALL) USING (date_key, topic_key)
WHERE difference <> 0
