-- The enriched items.
-- uses: items, version_lists
SELECT content_type, id, title, summary, news_site, ingestion_date, keyword_list, entities, topic,
    published_at_ts, published_date, published_month_str
FROM items JOIN version_lists USING (recency)
