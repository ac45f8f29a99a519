-- Items without a day or a site.
-- uses: items
SELECT content_type, id, if(published_date IS NULL, 'no_published_date', 'no_news_site') AS reason,
    published_at, news_site
FROM items WHERE published_date IS NULL OR news_site IS NULL
