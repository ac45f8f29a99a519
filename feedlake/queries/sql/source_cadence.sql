-- Each source's streaks and silences.
-- uses: sources_activity_daily
WITH days AS (
    SELECT *, published_date - (row_number() OVER source)::INTEGER AS streak,
        published_date - lag(published_date) OVER source - 1 AS silence
    FROM sources_activity_daily WHERE published_date IS NOT NULL AND news_site IS NOT NULL
    WINDOW source AS (PARTITION BY news_site, content_type ORDER BY published_date)
)
SELECT news_site, content_type, sum(items)::BIGINT AS items, count(*) AS active_days,
    min(published_date) AS first_date, max(published_date) AS last_date,
    max(streak_days) AS longest_streak, coalesce(max(silence), 0) AS longest_silence
FROM (SELECT *, count(*) OVER (PARTITION BY news_site, content_type, streak) AS streak_days FROM days)
GROUP BY ALL
