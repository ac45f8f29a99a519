-- The lines that the extract lands, as silver rows.
-- uses: extract_to_bronze, instants
SELECT endpoint AS content_type, item_id AS id, ingestion_date, title, line ->> 'summary' AS summary,
    line ->> 'news_site' AS news_site, line ->> 'published_at' AS published_at,
    instant AS published_at_ts, updated_at AS updated_at_ts, line
FROM extract_to_bronze LEFT JOIN instants ON time_text = (line ->> 'published_at')
