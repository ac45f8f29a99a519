-- The content fact after the raw lines, without the new keys, whose values are open.
-- uses: version_facts, named_facts
WITH newest AS (
    SELECT * EXCLUDE (origin, recency, summary) FROM version_facts WHERE origin = 'bronze'
    QUALIFY recency = max(recency) OVER (PARTITION BY content_type, id_content)
)
SELECT newest.*, content_key AS stored_key FROM newest LEFT JOIN fact_content USING (content_type, id_content)
UNION ALL BY NAME
SELECT * EXCLUDE (content_key, summary), content_key AS stored_key
FROM named_facts ANTI JOIN newest USING (content_type, id_content)
