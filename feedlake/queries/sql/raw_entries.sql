-- Each element of a page's results array, with its page.
SELECT page_id, run_id, run_date, endpoint,
    (generate_subscripts(results, 1) - 1)::INTEGER AS position,
    coalesce(unnest(results), 'null'::JSON) AS entry
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM feed_pages
)
