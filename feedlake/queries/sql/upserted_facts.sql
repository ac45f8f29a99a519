-- The content fact after an upsert of gold, without the new keys, whose values are open.
-- uses: gold_facts, named_facts
SELECT g.*, content_key AS stored_key, if(content_key IS NULL, 'inserted', 'updated') AS action
FROM gold_facts g LEFT JOIN fact_content USING (content_type, id_content)
UNION ALL BY NAME
SELECT * EXCLUDE (content_key), content_key AS stored_key, 'kept' AS action
FROM named_facts ANTI JOIN gold_facts USING (content_type, id_content)
