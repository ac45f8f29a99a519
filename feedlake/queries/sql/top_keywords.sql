-- Each item's ten most frequent tokens with rank and count.
-- uses: term_frequency
SELECT content_type, id,
    (row_number() OVER (PARTITION BY content_type, id ORDER BY occurrences DESC, token))::INTEGER AS rank,
    token, occurrences
FROM term_frequency
QUALIFY rank <= 10
