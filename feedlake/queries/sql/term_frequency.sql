-- Each item's tokens, counted.
-- uses: items, version_tokens
SELECT content_type, id, token, occurrences FROM items JOIN version_tokens USING (recency)
