-- How many links each site covers per first site, its own and none included.
-- uses: item_links, launch_event_coverage
SELECT news_site, first_site, count(DISTINCT label) AS links
FROM item_links JOIN launch_event_coverage USING (link_type, link_id)
WHERE news_site IS NOT NULL
GROUP BY ALL
