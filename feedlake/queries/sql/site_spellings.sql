-- Site names beside the commonest name that equals them but for case and padding.
-- uses: items
SELECT news_site, items, first(news_site) OVER same_site AS usual_spelling, max(items) OVER same_site AS usual_items
FROM (SELECT news_site, count(*) AS items FROM items WHERE news_site IS NOT NULL GROUP BY ALL)
WINDOW same_site AS (PARTITION BY lower(trim(news_site, ' ')) ORDER BY items DESC, news_site)
QUALIFY row_number() OVER same_site > 1
