"""DuckDB reference implementations of the two deduplication queries, for use in tests.

They use brute-force all-pairs comparison, so they only suit small tables with unique ids.
"""

# Connected components: label each of ``nodes`` with its smallest reachable id. ``links`` must
# contain every edge in both directions.
_COMPONENTS = """
reachable(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)
"""

TEXT_DUPLICATES = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM nodes
),
shingles AS (
    SELECT DISTINCT id, concat_ws(
        ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
        lead(word, 3) OVER onward, lead(word, 4) OVER onward
    ) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT id, count(*) AS n_shingles FROM shingles GROUP BY id),
sets AS (SELECT * FROM shingles JOIN sizes USING (id)),
links AS (
    SELECT a.id, b.id AS other
    FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.id, b.id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
{_COMPONENTS}
SELECT id AS doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN sizes USING (id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
degrees AS (SELECT id, count(*) AS n_links FROM links GROUP BY id),
{_COMPONENTS}
SELECT id AS vec_id, coalesce(n_links, 0) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN degrees USING (id)
"""
