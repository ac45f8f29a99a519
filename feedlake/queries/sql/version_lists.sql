-- The keywords and entities of every version.
-- uses: version_tokens, version_entities
SELECT recency, keyword_list, entities
FROM version_entities LEFT JOIN (
    SELECT recency, list(token ORDER BY occurrences DESC, token)[1:10] AS keyword_list
    FROM version_tokens GROUP BY recency
) USING (recency)
