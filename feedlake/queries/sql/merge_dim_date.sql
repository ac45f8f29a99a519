-- The stored days and those of the items.
-- uses: items
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT DISTINCT date_key, published_date,
    year(published_date)::INTEGER, month(published_date)::INTEGER, day(published_date)::INTEGER, true
FROM items ANTI JOIN dim_date USING (date_key) WHERE published_date IS NOT NULL
