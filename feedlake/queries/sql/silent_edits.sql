-- Item versions that came with more than one title and summary.
-- uses: page_items
SELECT endpoint, item_id, updated_at, count(*) AS entries, count(DISTINCT texts) AS variants,
    min(page_id) FILTER (texts IS DISTINCT FROM first_texts) AS first_edit_page_id
FROM (
    SELECT *, [payload ->> 'title', payload ->> 'summary'] AS texts,
        first(texts) OVER (PARTITION BY endpoint, item_id, updated_at ORDER BY page_id, position) AS first_texts
    FROM page_items WHERE reject_reason IS NULL
)
GROUP BY ALL
HAVING variants > 1
