-- Each entity's mentions per month.
-- uses: gold_refresh
SELECT entity, published_month_str, count(*) AS items, count(DISTINCT news_site) AS sites,
    (sum(count(*)) OVER (PARTITION BY entity ORDER BY published_month_str))::BIGINT AS items_to_date,
    min(published_month_str) OVER (PARTITION BY entity) AS first_month
FROM (SELECT unnest(entities) AS entity, published_month_str, news_site FROM gold_refresh)
WHERE published_month_str IS NOT NULL
GROUP BY entity, published_month_str
