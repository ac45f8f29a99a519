-- The entities of every version's title.
-- uses: versions
SELECT recency, list_filter(words, lambda word, place: list_position(words, word) = place)[1:10] AS entities
FROM (
    SELECT recency, list_filter(
        regexp_extract_all(coalesce(title, ''), '[\pL\pN_]+'),
        lambda word: regexp_full_match(word, '[A-Z][A-Za-z]{2,}|[A-Z]{2}')
    ) AS words
    FROM versions
)
