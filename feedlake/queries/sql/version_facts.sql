-- Every version that has a day and a site, shaped as a fact.
-- uses: versions, version_lists
SELECT origin, recency, content_type, id AS id_content, date_key, news_site, topic AS topic_name, title, summary,
    to_json(keyword_list)::VARCHAR AS keyword_list, to_json(entities)::VARCHAR AS entities
FROM versions JOIN version_lists USING (recency)
WHERE date_key IS NOT NULL AND news_site IS NOT NULL
