-- A full refresh of all five gold tables over silver and the raw lines.
-- uses: updated_items, version_lists
SELECT 'content_enriched' AS table_name, content_type, id, title, summary, news_site, ingestion_date,
    keyword_list, entities, topic, published_at_ts, published_date, published_month_str, NULL::BIGINT AS items
FROM updated_items JOIN version_lists USING (recency)
UNION ALL BY NAME
SELECT 'trends_daily' AS table_name, published_date, topic, count(*) AS items FROM updated_items GROUP BY ALL
UNION ALL BY NAME
SELECT 'trends_monthly' AS table_name, published_month_str, topic, count(*) AS items FROM updated_items GROUP BY ALL
UNION ALL BY NAME
SELECT 'sources_activity_daily' AS table_name, published_date, news_site, content_type, count(*) AS items
FROM updated_items GROUP BY ALL
UNION ALL BY NAME
SELECT 'sources_activity_monthly' AS table_name, published_month_str, news_site, content_type, count(*) AS items
FROM updated_items GROUP BY ALL
