-- Each item's keywords.
-- uses: gold_refresh
SELECT content_type, id, keyword_list FROM gold_refresh
