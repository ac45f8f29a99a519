-- Each item under the least link that can be reached from it.
-- uses: item_links
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.label, b.label AS other FROM item_links a JOIN item_links b USING (content_type, id)
), lowest(label, thread) USING KEY (label) AS (
    SELECT label, min(other) FROM neighbours GROUP BY label
    UNION ALL
    SELECT n.other, min(changed.thread)
    FROM lowest changed JOIN neighbours n ON n.label = changed.label
    JOIN recurring.lowest known ON known.label = n.other
    WHERE changed.thread < known.thread
    GROUP BY n.other
), threads AS (
    SELECT label, thread, count(*) OVER (PARTITION BY thread) AS thread_links FROM lowest
)
SELECT content_type, id, thread, count(*) OVER (PARTITION BY thread) AS thread_items, thread_links
FROM (SELECT DISTINCT content_type, id, thread, thread_links FROM item_links JOIN threads USING (label))
