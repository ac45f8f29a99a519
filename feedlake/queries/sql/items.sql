-- The newest silver row of each item.
-- uses: versions
SELECT *, count(*) OVER item AS landed_rows, min(ingestion_date) OVER item AS first_landed
FROM versions WHERE origin = 'silver'
WINDOW item AS (PARTITION BY content_type, id)
QUALIFY recency = max(recency) OVER item
