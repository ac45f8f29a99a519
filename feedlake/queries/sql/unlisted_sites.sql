-- Each site's rows against the list in force when they landed.
-- uses: site_lists, union_endpoints
SELECT news_site,
    count(*) FILTER (NOT listed) AS unlisted_rows,
    count(*) FILTER (listed) AS listed_rows,
    min(ingestion_date) FILTER (NOT listed) AS first_date,
    max(ingestion_date) FILTER (NOT listed) AS last_date
FROM (
    SELECT news_site, r.ingestion_date, list_contains(sites, news_site) AS listed
    FROM union_endpoints r ASOF JOIN site_lists l ON r.ingestion_date >= l.ingestion_date
    WHERE news_site IS NOT NULL
)
GROUP BY ALL
HAVING unlisted_rows > 0
