-- Each rule of the star, counted on its own.
SELECT * FROM (VALUES
    ('dim_date', 'unique', 'date_key', (SELECT count(*) - count(DISTINCT [date_key]) FROM dim_date)),
    ('dim_topic', 'unique', 'topic_key', (SELECT count(*) - count(DISTINCT [topic_key]) FROM dim_topic)),
    ('dim_topic', 'unique', 'topic_name', (SELECT count(*) - count(DISTINCT [topic_name]) FROM dim_topic)),
    ('dim_source', 'unique', 'source_key', (SELECT count(*) - count(DISTINCT [source_key]) FROM dim_source)),
    ('dim_source', 'unique', 'news_site,content_type',
        (SELECT count(*) - count(DISTINCT (news_site, content_type)) FROM dim_source)),
    ('fact_content', 'unique', 'content_key', (SELECT count(*) - count(DISTINCT [content_key]) FROM fact_content)),
    ('fact_content', 'unique', 'content_type,id_content',
        (SELECT count(*) - count(DISTINCT (content_type, id_content)) FROM fact_content)),
    ('fact_trends_daily', 'unique', 'date_key,topic_key',
        (SELECT count(*) - count(DISTINCT (date_key, topic_key)) FROM fact_trends_daily)),
    ('dim_date', 'not_null', '*', (SELECT count(*) FROM dim_date
        WHERE date_key IS NULL OR date IS NULL OR year IS NULL OR month IS NULL OR day IS NULL)),
    ('dim_topic', 'not_null', '*', (SELECT count(*) FROM dim_topic WHERE topic_key IS NULL OR topic_name IS NULL)),
    ('dim_source', 'not_null', '*', (SELECT count(*) FROM dim_source
        WHERE source_key IS NULL OR news_site IS NULL OR content_type IS NULL)),
    ('fact_content', 'not_null', '*', (SELECT count(*) FROM fact_content
        WHERE content_key IS NULL OR content_type IS NULL OR id_content IS NULL
            OR date_key IS NULL OR source_key IS NULL OR topic_key IS NULL)),
    ('fact_trends_daily', 'not_null', '*', (SELECT count(*) FROM fact_trends_daily
        WHERE date_key IS NULL OR topic_key IS NULL OR items_count IS NULL)),
    ('fact_content', 'reference', 'date_key',
        (SELECT count(date_key) FROM fact_content ANTI JOIN dim_date USING (date_key))),
    ('fact_content', 'reference', 'source_key',
        (SELECT count(source_key) FROM fact_content ANTI JOIN dim_source USING (source_key))),
    ('fact_content', 'reference', 'topic_key',
        (SELECT count(topic_key) FROM fact_content ANTI JOIN dim_topic USING (topic_key))),
    ('fact_trends_daily', 'reference', 'date_key',
        (SELECT count(date_key) FROM fact_trends_daily ANTI JOIN dim_date USING (date_key))),
    ('fact_trends_daily', 'reference', 'topic_key',
        (SELECT count(topic_key) FROM fact_trends_daily ANTI JOIN dim_topic USING (topic_key)))
) AS audit(table_name, rule, column_names, violations)
