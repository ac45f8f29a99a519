-- The newest row of each item once the raw lines have reached silver.
-- uses: versions
SELECT * FROM versions WHERE origin <> 'pages' QUALIFY recency = max(recency) OVER (PARTITION BY content_type, id)
