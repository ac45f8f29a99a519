-- Content facts with all three dimensions.
SELECT content_key, id_content, title, date, year, month, news_site, dim_source.content_type, topic_name
FROM fact_content JOIN dim_date USING (date_key) JOIN dim_source USING (source_key) JOIN dim_topic USING (topic_key)
