-- The sites in only one of two successive lists.
-- uses: site_lists
SELECT ingestion_date, news_site, if(list_contains(sites, news_site), 'added', 'removed') AS change, previous_date
FROM (
    SELECT *, unnest(list_distinct(sites || previous_sites)) AS news_site
    FROM (
        SELECT *, lag(ingestion_date) OVER dates AS previous_date, lag(sites) OVER dates AS previous_sites
        FROM site_lists WINDOW dates AS (ORDER BY ingestion_date)
    )
)
WHERE list_contains(sites, news_site) <> list_contains(previous_sites, news_site)
