-- Content facts per source.
SELECT news_site, dim_source.content_type, count(*) AS total_items
FROM fact_content JOIN dim_source USING (source_key)
GROUP BY ALL
