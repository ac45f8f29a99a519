-- Each silver row's topic.
-- uses: versions
SELECT content_type, id, title, topic FROM versions WHERE origin = 'silver'
