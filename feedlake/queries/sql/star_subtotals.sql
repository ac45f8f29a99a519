-- The wide facts under every subset of month, topic and content type.
-- uses: star_join
SELECT grouping(month_str, topic_name, content_type)::INTEGER AS level, month_str, topic_name, content_type,
    count(*) AS items, count(DISTINCT news_site) AS sites
FROM (SELECT *, strftime(date, '%Y-%m') AS month_str FROM star_join)
GROUP BY CUBE (month_str, topic_name, content_type)
HAVING count(*) > 0
