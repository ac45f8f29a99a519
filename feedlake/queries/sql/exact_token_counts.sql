-- Every token's occurrences per topic.
-- uses: items, version_tokens
SELECT *, (sum(occurrences) OVER (PARTITION BY topic))::BIGINT AS topic_occurrences
FROM (
    SELECT topic, token, sum(occurrences)::BIGINT AS occurrences
    FROM items JOIN version_tokens USING (recency) GROUP BY ALL
)
