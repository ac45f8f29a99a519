-- Each day against the 28 days before it, empty days spelled out.
-- uses: trends_daily
SELECT d.published_date, d.topic, d.items,
    avg(coalesce(b.items, 0)) AS baseline_mean, stddev_pop(coalesce(b.items, 0)) AS baseline_sd,
    (d.items - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM (SELECT *, unnest(range(1, 29))::INTEGER AS back FROM trends_daily WHERE published_date IS NOT NULL) d
LEFT JOIN trends_daily b ON b.topic = d.topic AND b.published_date = d.published_date - back
GROUP BY d.published_date, d.topic, d.items
