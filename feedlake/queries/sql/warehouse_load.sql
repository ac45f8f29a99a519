-- Per table, the incoming rows that were and were not stored.
-- uses: items, merge_dim_date, merged_topics, merged_sources, upserted_facts, upsert_fact_trends
SELECT table_name, rows_before, inserted, incoming - inserted AS matched, rows_before + inserted AS rows_after
FROM (VALUES
    ('dim_date', (SELECT count(*) FROM dim_date), (SELECT count(*) FROM merge_dim_date WHERE is_new),
        (SELECT count(DISTINCT date_key) FROM items)),
    ('dim_topic', (SELECT count(*) FROM dim_topic), (SELECT count(*) FROM merged_topics WHERE stored_key IS NULL),
        (SELECT count(DISTINCT topic) FROM items)),
    ('dim_source', (SELECT count(*) FROM dim_source), (SELECT count(*) FROM merged_sources WHERE stored_key IS NULL),
        (SELECT count(DISTINCT (news_site, content_type)) FROM items WHERE news_site IS NOT NULL)),
    ('fact_content', (SELECT count(*) FROM fact_content),
        (SELECT count(*) FROM upserted_facts WHERE action = 'inserted'),
        (SELECT count(*) FROM upserted_facts WHERE action <> 'kept')),
    ('fact_trends_daily', (SELECT count(*) FROM fact_trends_daily),
        (SELECT count(*) FROM upsert_fact_trends WHERE action = 'inserted'),
        (SELECT count(*) FROM upsert_fact_trends WHERE action <> 'kept'))
) AS loads(table_name, rows_before, inserted, incoming)
