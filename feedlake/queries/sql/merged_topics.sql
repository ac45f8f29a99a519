-- The topic dimension after a merge, without the new keys, whose values are open.
-- uses: items
SELECT topic_name, topic_key AS stored_key
FROM dim_topic FULL JOIN (SELECT DISTINCT topic AS topic_name FROM items) USING (topic_name)
