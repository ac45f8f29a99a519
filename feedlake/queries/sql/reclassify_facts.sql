-- Stored facts by their stored topic and the topic of their title.
-- uses: topic_rules
SELECT old_topic, new_topic, count(*) AS facts, old_topic IS DISTINCT FROM new_topic AS moved
FROM (
    SELECT topic_name AS old_topic, coalesce((
        SELECT arg_min(topic, priority) FROM topic_rules WHERE contains(lower(replace(title, 'İ', 'i.')), keyword)
    ), 'other') AS new_topic
    FROM fact_content LEFT JOIN dim_topic USING (topic_key)
)
GROUP BY old_topic, new_topic
