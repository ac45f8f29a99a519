-- Each month replayed from the rows that had landed by its last day.
-- uses: versions, trends_monthly
SELECT published_month_str, topic, coalesce(closed, 0) AS items_at_close, coalesce(items, 0) AS items_now,
    items_now - items_at_close AS restated_by
FROM (SELECT * FROM trends_monthly WHERE published_month_str IS NOT NULL)
FULL JOIN (
    SELECT published_month_str, topic, count(*) AS closed
    FROM (
        SELECT max(recency) AS recency, month_end
        FROM (SELECT DISTINCT content_type, id, last_day(published_date) AS month_end FROM versions)
        JOIN versions USING (content_type, id)
        WHERE origin = 'silver' AND ingestion_date <= month_end
        GROUP BY content_type, id, month_end
    )
    JOIN versions USING (recency)
    WHERE last_day(published_date) = month_end
    GROUP BY ALL
) USING (published_month_str, topic)
