-- The twenty keywords per week that gained most.
-- uses: item_keywords
WITH weekly AS (
    SELECT date_trunc('week', published_date)::DATE AS week_start, keyword, count(*) AS items
    FROM item_keywords WHERE published_date IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(p.items, 0) AS previous_items, w.items - previous_items AS gain
    FROM weekly w LEFT JOIN weekly p ON p.keyword = w.keyword AND p.week_start = w.week_start - 7
)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, keyword))::INTEGER AS rank,
    keyword, items, previous_items, gain
FROM gains WHERE gain > 0
QUALIFY rank <= 20
