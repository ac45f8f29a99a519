-- The accepted lines as silver rows.
-- uses: checked_lines, instants
SELECT endpoint AS content_type, ingestion_date, id,
    item ->> 'title' AS title, item ->> 'summary' AS summary,
    item ->> 'news_site' AS news_site, item ->> 'url' AS url,
    nullif((item -> 'authors')::VARCHAR, 'null') AS authors,
    nullif((item -> 'events')::VARCHAR, 'null') AS events,
    nullif((item -> 'launches')::VARCHAR, 'null') AS launches,
    instant AS published_at_ts, updated_at_ts,
    year(instant)::INTEGER AS published_year, month(instant)::INTEGER AS published_month,
    item ->> 'published_at' AS published_at, batch_id, item::VARCHAR AS line
FROM checked_lines LEFT JOIN instants ON time_text = (item ->> 'published_at')
WHERE reason IS NULL
