-- The last valid document of each run date.
SELECT run_date AS ingestion_date, max(fetch_id) AS fetch_id, arg_max(body, fetch_id) AS payload
FROM feed_info WHERE json_valid(body) GROUP BY run_date
