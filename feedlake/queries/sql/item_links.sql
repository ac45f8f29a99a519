-- One row per item and distinct launch or event.
-- uses: items
SELECT content_type, id, news_site, published_at_ts, link_type, link_id, link_type || ':' || link_id AS label
FROM items JOIN (
    SELECT recency, 'launch' AS link_type,
        unnest(if(content_type = 'articles', launches ->> '$[*].launch_id', launches ->> '$[*]')) AS link_id
    FROM items
    UNION
    SELECT recency, 'event', unnest(if(content_type = 'articles', events ->> '$[*].event_id', events ->> '$[*]'))
    FROM items
) USING (recency)
WHERE link_id <> ''
