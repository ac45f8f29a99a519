-- Each silver row's entities.
-- uses: versions, version_entities
SELECT content_type, id, title, entities FROM versions JOIN version_entities USING (recency) WHERE origin = 'silver'
