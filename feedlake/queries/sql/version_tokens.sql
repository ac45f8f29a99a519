-- The tokens of every version, counted.
-- uses: versions
SELECT recency, token, count(*) AS occurrences
FROM (
    SELECT recency, unnest(
        regexp_split_to_array(lower(replace(concat_ws(' ', title, summary), 'İ', 'i.')), '[^a-z0-9]+')
    ) AS token
    FROM versions
)
WHERE length(token) >= 3 AND token NOT IN (
    'about', 'after', 'and', 'are', 'been', 'before', 'being', 'for', 'from', 'into', 'its',
    'over', 'that', 'the', 'these', 'this', 'those', 'under', 'was', 'were', 'with'
)
GROUP BY ALL
