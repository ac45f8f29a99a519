-- Every fact with a key that leads nowhere, and the names it has once it is mended.
-- uses: items, topic_rules
SELECT table_name, content_key, date_key, topic_key AS stored_topic_key, no_date, no_source, no_topic,
    if(mendable, 'mended', 'quarantined') AS action,
    if(mendable, site, NULL) AS news_site, if(mendable, subject, NULL) AS topic_name
FROM (
    SELECT *, (NOT no_date OR try_strptime(date_key::VARCHAR, '%Y%m%d') IS NOT NULL AND date_key >= 10000101)
        AND subject IS NOT NULL AND (NOT no_source OR site IS NOT NULL) AS mendable
    FROM (
        SELECT table_name, content_key, f.date_key, f.topic_key, d.date_key IS NULL AS no_date,
            content_key IS NOT NULL AND s.source_key IS NULL AS no_source, t.topic_key IS NULL AS no_topic,
            coalesce(s.news_site, i.news_site) AS site,
            coalesce(t.topic_name, if(content_key IS NULL, NULL, coalesce((
                SELECT arg_min(r.topic, priority) FROM topic_rules r
                WHERE contains(lower(replace(f.title, 'İ', 'i.')), keyword)
            ), 'other'))) AS subject
        FROM (
            SELECT 'fact_content' AS table_name, * FROM fact_content
            UNION ALL BY NAME SELECT 'fact_trends_daily' AS table_name, * FROM fact_trends_daily
        ) f
        LEFT JOIN dim_date d ON d.date_key = f.date_key
        LEFT JOIN dim_source s ON s.source_key = f.source_key
        LEFT JOIN dim_topic t ON t.topic_key = f.topic_key
        LEFT JOIN items i ON i.content_type = f.content_type AND i.id = f.id_content
    )
)
WHERE no_date OR no_source OR no_topic
