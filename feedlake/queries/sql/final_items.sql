-- The newest row of each item once the pages and the raw lines have reached silver.
-- uses: versions
SELECT * FROM versions QUALIFY recency = max(recency) OVER (PARTITION BY content_type, id)
