-- Each author's items.
-- uses: items
WITH credits AS (
    SELECT DISTINCT content_type, id, news_site, published_date,
        trim(unnest(if(content_type = 'articles', authors ->> '$[*].name', authors ->> '$[*]')), ' ') AS author
    FROM items
)
SELECT author, count(*) FILTER (content_type = 'articles') AS articles,
    count(*) FILTER (content_type = 'blogs') AS blogs, count(*) FILTER (credited > 1) AS shared_items,
    count(DISTINCT news_site) AS sites, min(published_date) AS first_date, max(published_date) AS last_date
FROM (SELECT *, count(*) OVER (PARTITION BY content_type, id) AS credited FROM credits WHERE author <> '')
GROUP BY ALL
