-- Both facts after an upsert of gold by names, with the keys that the stored star already had.
-- uses: gold_facts, items
SELECT 'fact_content' AS table_name, content_type, id_content, g.date_key, news_site, topic_name,
    content_key AS known_content_key, s.source_key AS known_source_key, t.topic_key AS known_topic_key,
    g.title, g.summary, g.keyword_list, g.entities, NULL::BIGINT AS items_count
FROM gold_facts g
LEFT JOIN fact_content USING (content_type, id_content)
LEFT JOIN dim_source s USING (news_site, content_type)
LEFT JOIN dim_topic t USING (topic_name)
UNION ALL
SELECT 'fact_content', f.content_type, id_content, date_key, news_site, topic_name, content_key, source_key, topic_key,
    title, summary, keyword_list, entities, NULL
FROM (SELECT * FROM fact_content ANTI JOIN gold_facts USING (content_type, id_content)) f
LEFT JOIN dim_source USING (source_key)
LEFT JOIN dim_topic USING (topic_key)
UNION ALL BY NAME
SELECT 'fact_trends_daily' AS table_name, date_key, topic_name, coalesce(held_key, named_key) AS known_topic_key,
    coalesce(incoming, held) AS items_count
FROM (
    SELECT date_key, topic_name, topic_key AS held_key, items_count AS held
    FROM fact_trends_daily LEFT JOIN dim_topic USING (topic_key)
)
FULL JOIN (
    SELECT date_key, topic AS topic_name, topic_key AS named_key, count(*) AS incoming
    FROM items LEFT JOIN dim_topic d ON d.topic_name = topic WHERE date_key IS NOT NULL GROUP BY ALL
) USING (date_key, topic_name)
