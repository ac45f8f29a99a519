-- Each link's items.
-- uses: item_links
SELECT link_type, link_id, count(*) AS items, count(DISTINCT news_site) AS sites,
    min(published_at_ts) AS first_published, max(published_at_ts) AS last_published,
    first(news_site ORDER BY published_at_ts, news_site)
        FILTER (news_site IS NOT NULL AND published_at_ts IS NOT NULL) AS first_site
FROM item_links GROUP BY ALL
