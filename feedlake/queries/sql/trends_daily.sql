-- Items per day and topic.
-- uses: items
SELECT published_date, topic, count(*) AS items FROM items GROUP BY ALL
