-- Each rule keyword against the titles that contain it.
-- uses: items, topic_rules
SELECT keyword, rule_topic, count(id) AS hits,
    count(id) FILTER (NOT regexp_matches(lowered, '(^|[^a-z0-9])' || keyword || '($|[^a-z0-9])')) AS inside_word_only,
    count(id) FILTER (topic <> rule_topic) AS overruled,
    count(id) FILTER (keywords_found = 1) AS sole_hits
FROM (
    SELECT keyword, r.topic AS rule_topic, i.id, i.topic, lowered,
        count(*) OVER (PARTITION BY recency) AS keywords_found
    FROM topic_rules r LEFT JOIN items i ON contains(lowered, keyword)
)
GROUP BY ALL
