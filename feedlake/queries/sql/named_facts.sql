-- The stored content facts with the names behind their keys.
SELECT f.content_type, id_content, content_key, date_key, news_site, topic_name, title, summary, keyword_list, entities
FROM fact_content f LEFT JOIN dim_source USING (source_key) LEFT JOIN dim_topic USING (topic_key)
