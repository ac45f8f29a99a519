-- The source dimension after a merge, without the new keys, whose values are open.
-- uses: items
SELECT news_site, content_type, source_key AS stored_key
FROM dim_source
FULL JOIN (SELECT DISTINCT news_site, content_type FROM items WHERE news_site IS NOT NULL) USING (news_site, content_type)
