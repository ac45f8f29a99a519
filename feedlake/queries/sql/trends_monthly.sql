-- Items per month and topic.
-- uses: items
SELECT published_month_str, topic, count(*) AS items FROM items GROUP BY ALL
