-- The facts that gold gives, without surrogate keys.
-- uses: items, version_facts
SELECT * EXCLUDE (origin, recency) FROM version_facts SEMI JOIN items USING (recency)
