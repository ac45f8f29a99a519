-- The stored facts against those that gold gives.
-- uses: gold_facts, named_facts
SELECT content_type,
    count(*) FILTER (NOT is_stored) AS not_loaded,
    count(*) FILTER (NOT is_incoming) AS only_stored,
    count(*) FILTER (NOT list_bool_or(differs)) AS up_to_date,
    count(*) FILTER (list_bool_or(differs)) AS outdated,
    count(*) FILTER (differs[1]) AS day_differs, count(*) FILTER (differs[2]) AS site_differs,
    count(*) FILTER (differs[3]) AS topic_differs, count(*) FILTER (differs[4]) AS text_differs
FROM (
    SELECT content_type, f.date_key IS NOT NULL AS is_stored, g.date_key IS NOT NULL AS is_incoming,
        CASE WHEN is_stored AND is_incoming THEN [
            f.date_key <> g.date_key,
            f.news_site IS DISTINCT FROM g.news_site,
            f.topic_name IS DISTINCT FROM g.topic_name,
            f.title IS DISTINCT FROM g.title OR f.summary IS DISTINCT FROM g.summary
        ] END AS differs
    FROM named_facts f FULL JOIN gold_facts g USING (content_type, id_content)
)
GROUP BY ALL
