-- Each crawl, walked one link at a time.
WITH RECURSIVE standing AS (
    SELECT run_id, endpoint, url, page_id, page_no, nullif(page ->> 'next', '') AS next_url
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM feed_pages)
    WHERE json_type(page) = 'OBJECT'
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, endpoint, url)
), walk AS (
    SELECT run_id, endpoint, next_url, [page_id] AS visited FROM standing WHERE page_no = 1
    QUALIFY page_id = min(page_id) OVER (PARTITION BY run_id, endpoint)
    UNION ALL
    SELECT s.run_id, s.endpoint, s.next_url, list_append(visited, page_id)
    FROM walk w JOIN standing s ON s.run_id = w.run_id AND s.endpoint = w.endpoint AND s.url = w.next_url
    WHERE NOT list_contains(visited, page_id)
), ends AS (
    SELECT * FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY run_id, endpoint)
), crawls AS (
    SELECT run_id, endpoint, count(url) AS pages, list(url) AS urls
    FROM (SELECT DISTINCT run_id, endpoint FROM feed_pages) LEFT JOIN standing USING (run_id, endpoint)
    GROUP BY ALL
)
SELECT run_id, endpoint,
    CASE WHEN visited IS NULL THEN 'no_start' WHEN next_url IS NULL THEN 'complete'
        WHEN list_contains(urls, next_url) THEN 'loop' ELSE 'broken' END AS outcome,
    coalesce(len(visited), 0) AS pages_reached,
    pages - pages_reached AS pages_unreached,
    visited[-1] AS last_page_id
FROM crawls LEFT JOIN ends USING (run_id, endpoint)
