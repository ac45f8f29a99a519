-- The monthly topic report after the whole chain.
-- uses: final_trends, final_dates
SELECT year, month, topic_name, sum(items_count)::BIGINT AS total_items
FROM final_trends JOIN final_dates USING (date_key)
WHERE topic_name IS NOT NULL
GROUP BY ALL
