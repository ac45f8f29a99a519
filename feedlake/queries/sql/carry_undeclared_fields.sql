-- The undeclared fields of each item's newest raw line.
-- uses: versions
SELECT content_type, id, ingestion_date, field, value
FROM (
    SELECT * FROM versions WHERE origin <> 'silver'
    QUALIFY recency = max(recency) OVER (PARTITION BY content_type, id)
)
LEFT JOIN (
    SELECT recency, member.key AS field, member.value::VARCHAR AS value
    FROM (SELECT recency, unnest(map_entries(line::JSON::MAP(VARCHAR, JSON))) AS member FROM versions)
    WHERE member.value::VARCHAR <> 'null' AND member.key NOT IN (
        'id', 'title', 'summary', 'news_site', 'url', 'published_at', 'updated_at', 'authors', 'events', 'launches'
    )
) USING (recency)
