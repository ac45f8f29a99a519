-- Every row of the three origins with its topic, day and month. The greatest recency is the newest.
-- uses: silver_rows, accepted_lines, landed_rows, topic_rules
SELECT *,
    coalesce((SELECT arg_min(topic, priority) FROM topic_rules WHERE contains(lowered, keyword)), 'other') AS topic,
    published_at_ts::DATE AS published_date,
    strftime(published_at_ts, '%Y-%m') AS published_month_str,
    strftime(published_at_ts, '%Y%m%d')::BIGINT AS date_key,
    row_number() OVER (
        ORDER BY updated_at_ts NULLS FIRST, ingestion_date, published_at NULLS FIRST, news_site NULLS FIRST,
            title NULLS FIRST, summary NULLS FIRST
    ) AS recency
FROM (
    SELECT *, lower(replace(title, 'İ', 'i' || chr(775))) AS lowered
    FROM (
        SELECT 'silver' AS origin, * FROM silver_rows
        UNION ALL BY NAME SELECT 'bronze' AS origin, * FROM accepted_lines
        UNION ALL BY NAME SELECT 'pages' AS origin, * FROM landed_rows
    )
)
