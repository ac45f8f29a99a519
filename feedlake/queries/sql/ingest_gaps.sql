-- Each endpoint's days without a landed row.
-- uses: versions
WITH landed AS (
    SELECT DISTINCT content_type, ingestion_date FROM versions WHERE origin <> 'pages'
), expected AS (
    SELECT unnest(['articles', 'blogs', 'reports']) AS endpoint, day::DATE AS missing_date
    FROM (SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY)) AS day FROM landed)
)
SELECT endpoint, missing_date,
    (SELECT max(ingestion_date) FROM landed WHERE content_type = endpoint AND ingestion_date < missing_date) AS last_landed,
    missing_date NOT IN (SELECT ingestion_date FROM landed) AS whole_feed
FROM expected ANTI JOIN landed ON content_type = endpoint AND ingestion_date = missing_date
