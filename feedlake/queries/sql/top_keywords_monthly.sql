-- The twenty leading keywords per month and topic.
-- uses: item_keywords
SELECT published_month_str, topic,
    (row_number() OVER (PARTITION BY published_month_str, topic ORDER BY count(*) DESC, keyword))::INTEGER AS rank,
    keyword, count(*) AS items
FROM item_keywords WHERE published_month_str IS NOT NULL
GROUP BY published_month_str, topic, keyword
QUALIFY rank <= 20
