-- Entities that two or more titles name together.
-- uses: gold_refresh
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS total
    FROM (SELECT content_type, id, unnest(entities) AS entity FROM gold_refresh)
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS items, a.total AS items_a, b.total AS items_b,
    count(*) * (SELECT count(*) FROM gold_refresh) / (a.total * b.total) AS lift
FROM mentions a JOIN mentions b ON a.content_type = b.content_type AND a.id = b.id AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.total, b.total
HAVING count(*) >= 2
