-- Pages and entries per endpoint and ten minutes.
-- uses: page_items
SELECT time_bucket(INTERVAL 10 MINUTE, make_timestamp(epoch_us(fetched_at))) AS window_start, endpoint,
    count(*) AS pages,
    count(*) FILTER (
        CASE WHEN json_valid(body) THEN json_type(body, '$.results') END IS DISTINCT FROM 'ARRAY'
    ) AS unusable_pages,
    coalesce(sum(page_entries), 0)::BIGINT AS entries,
    coalesce(sum(page_rejects), 0)::BIGINT AS rejected
FROM feed_pages LEFT JOIN (
    SELECT page_id, count(*) AS page_entries, count(reject_reason) AS page_rejects FROM page_items GROUP BY ALL
) USING (page_id)
GROUP BY ALL
