-- The ten largest source totals.
-- uses: source_totals
SELECT * FROM source_totals ORDER BY total_items DESC, news_site, content_type LIMIT 10
