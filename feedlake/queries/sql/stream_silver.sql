-- Silver as the stream writes it.
-- uses: bronze_to_silver
SELECT * EXCLUDE (url, authors, events, launches) FROM bronze_to_silver
