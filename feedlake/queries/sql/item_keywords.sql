-- One row per item and keyword.
-- uses: gold_refresh
SELECT published_date, published_month_str, topic, news_site, unnest(keyword_list) AS keyword FROM gold_refresh
