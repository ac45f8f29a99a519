-- The date dimension after the whole chain.
-- uses: final_items
SELECT date_key, year, month FROM dim_date
UNION ALL
SELECT DISTINCT date_key, year(published_date)::INTEGER, month(published_date)::INTEGER
FROM final_items ANTI JOIN dim_date USING (date_key) WHERE date_key IS NOT NULL
