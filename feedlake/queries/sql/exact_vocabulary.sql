-- Token occurrences and distinct tokens per topic, for each month and for all.
-- uses: items, version_tokens
SELECT coalesce(published_month_str, 'all') AS period, topic,
    sum(occurrences)::BIGINT AS occurrences, count(DISTINCT token) AS distinct_tokens
FROM items JOIN version_tokens USING (recency)
WHERE published_month_str IS NOT NULL
GROUP BY GROUPING SETS ((published_month_str, topic), (topic))
