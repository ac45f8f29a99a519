-- Each site's items per topic.
-- uses: items
SELECT *,
    CASE greatest(launch, science, business, policy, other) WHEN launch THEN 'launch' WHEN science THEN 'science'
        WHEN business THEN 'business' WHEN policy THEN 'policy' ELSE 'other' END AS leading_topic
FROM (
    SELECT news_site,
        count(*) FILTER (topic = 'launch') AS launch, count(*) FILTER (topic = 'science') AS science,
        count(*) FILTER (topic = 'business') AS business, count(*) FILTER (topic = 'policy') AS policy,
        count(*) FILTER (topic = 'other') AS other, count(*) AS items
    FROM items GROUP BY ALL
)
