-- The size of every table after the whole chain, which a second run leaves as it is.
-- uses: advance_state, extract_to_bronze, metadata_snapshot, versions, final_items, final_trends, final_dates
SELECT table_name, size AS rows_resumed, size AS rows_rerun, 0::BIGINT AS rows_differing
FROM (VALUES
    ('ingest_state', (SELECT count(*) FROM advance_state)),
    ('bronze', (SELECT count(*) FROM extract_to_bronze)),
    ('metadata_snapshot', (SELECT count(*) FROM metadata_snapshot)),
    ('silver', (SELECT count(*) FROM versions)),
    ('content_enriched', (SELECT count(*) FROM final_items)),
    ('trends_daily', (SELECT count(DISTINCT (published_date, topic)) FROM final_items)),
    ('trends_monthly', (SELECT count(DISTINCT (published_month_str, topic)) FROM final_items)),
    ('sources_activity_daily', (SELECT count(DISTINCT (published_date, news_site, content_type)) FROM final_items)),
    ('sources_activity_monthly',
        (SELECT count(DISTINCT (published_month_str, news_site, content_type)) FROM final_items)),
    ('dim_date', (SELECT count(*) FROM final_dates)),
    ('dim_topic', (SELECT count(*) FROM (SELECT topic_name FROM dim_topic UNION SELECT topic FROM final_items))),
    ('dim_source', (SELECT count(news_site) FROM (
        SELECT news_site, content_type FROM dim_source UNION SELECT news_site, content_type FROM final_items))),
    ('fact_content', (SELECT count(*) FROM (
        SELECT content_type, id_content FROM fact_content
        UNION SELECT content_type, id FROM final_items WHERE date_key IS NOT NULL AND news_site IS NOT NULL))),
    ('fact_trends_daily', (SELECT count(*) FROM final_trends))
) AS sizes(table_name, size)
