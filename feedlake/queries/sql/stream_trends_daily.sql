-- The newest raw line of each item, per day and topic.
-- uses: versions
SELECT published_date, topic, count(*) AS items
FROM (
    SELECT * FROM versions WHERE origin = 'bronze'
    QUALIFY recency = max(recency) OVER (PARTITION BY content_type, id)
)
GROUP BY ALL
