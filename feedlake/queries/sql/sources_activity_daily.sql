-- Items per day and source.
-- uses: items
SELECT published_date, news_site, content_type, count(*) AS items FROM items GROUP BY ALL
