-- The ten keywords per site with the highest score.
-- uses: item_keywords
SELECT news_site, (row_number() OVER (PARTITION BY news_site ORDER BY score DESC, keyword))::INTEGER AS rank,
    keyword, site_items, all_items, score
FROM (
    SELECT news_site, keyword, count(*) AS site_items,
        (sum(count(*)) OVER (PARTITION BY keyword))::BIGINT AS all_items,
        site_items * site_items / all_items AS score
    FROM item_keywords WHERE news_site IS NOT NULL GROUP BY news_site, keyword
)
QUALIFY rank <= 10
