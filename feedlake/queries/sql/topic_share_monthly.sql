-- Each topic's share of the month and growth on the month before.
-- uses: trends_monthly
SELECT m.published_month_str, m.topic, m.items,
    m.items / sum(m.items) OVER (PARTITION BY m.published_month_str) AS share,
    coalesce(p.items, 0) AS previous_items, (m.items - p.items) / p.items AS growth
FROM trends_monthly m LEFT JOIN trends_monthly p ON p.topic = m.topic
    AND (p.published_month_str || '-01')::DATE + INTERVAL 1 MONTH = (m.published_month_str || '-01')::DATE
WHERE m.published_month_str IS NOT NULL
