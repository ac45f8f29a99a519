-- Content facts per month and source.
SELECT year, month, news_site, dim_source.content_type, count(*) AS total_items
FROM fact_content JOIN dim_date USING (date_key) JOIN dim_source USING (source_key)
GROUP BY ALL
