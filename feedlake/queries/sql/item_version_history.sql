-- Each item's versions in time order.
-- uses: versions
SELECT content_type, id, row_number() OVER history AS version_no,
    updated_at_ts AS valid_from, lead(updated_at_ts) OVER history AS valid_to, topic,
    title IS DISTINCT FROM lag(title, 1, title) OVER history AS title_changed,
    summary IS DISTINCT FROM lag(summary, 1, summary) OVER history AS summary_changed,
    topic <> lag(topic, 1, topic) OVER history AS topic_changed
FROM (
    SELECT * FROM versions WHERE origin = 'silver' AND updated_at_ts IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY content_type, id, updated_at_ts)
)
WINDOW history AS (PARTITION BY content_type, id ORDER BY updated_at_ts)
