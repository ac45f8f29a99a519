-- The three silver tables as one. Null fields of a list's objects are left out of its JSON.
SELECT 'articles' AS content_type, id, title, summary, news_site, url, published_at, updated_at, featured,
    to_json([json_merge_patch('{}', to_json(element)) FOR element IN authors])::VARCHAR AS authors,
    to_json([json_merge_patch('{}', to_json(element)) FOR element IN events])::VARCHAR AS events,
    to_json([json_merge_patch('{}', to_json(element)) FOR element IN launches])::VARCHAR AS launches,
    ingestion_date
FROM silver_articles
UNION ALL BY NAME
SELECT 'blogs' AS content_type, * REPLACE (
    to_json(authors)::VARCHAR AS authors, to_json(events)::VARCHAR AS events, to_json(launches)::VARCHAR AS launches
)
FROM silver_blogs
UNION ALL BY NAME
SELECT 'reports' AS content_type, * FROM silver_reports
