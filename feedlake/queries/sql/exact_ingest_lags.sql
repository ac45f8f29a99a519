-- Each source's lags in seconds, sorted.
-- uses: items
SELECT news_site, content_type,
    list_sort(list(floor((epoch_us((first_landed + 1)::TIMESTAMP) - epoch_us(published_at_ts)) / 1e6)::BIGINT)) AS lags
FROM items WHERE published_at_ts IS NOT NULL GROUP BY ALL
