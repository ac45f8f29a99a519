-- Two full counts, without and with the raw lines, compared item by item.
-- uses: items, versions
SELECT published_date, topic,
    count(*) FILTER (was_in) AS items_before, count(*) FILTER (NOT was_in) AS added,
    count(*) FILTER (NOT is_in) AS removed, count(*) FILTER (is_in) AS items_after
FROM (
    SELECT published_date, topic, content_type, id, bool_or(NOT later) AS was_in, bool_or(later) AS is_in
    FROM (
        SELECT published_date, topic, content_type, id, false AS later FROM items
        UNION ALL
        SELECT published_date, topic, content_type, id, true FROM versions WHERE origin <> 'pages'
        QUALIFY recency = max(recency) OVER (PARTITION BY content_type, id)
    )
    GROUP BY ALL
)
GROUP BY ALL
