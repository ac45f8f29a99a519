-- Each item's newest values.
-- uses: items
SELECT content_type, id, updated_at_ts, ingestion_date, published_at, news_site, title, summary, landed_rows
FROM items
