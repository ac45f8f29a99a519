-- Items per month and source.
-- uses: items
SELECT published_month_str, news_site, content_type, count(*) AS items FROM items GROUP BY ALL
