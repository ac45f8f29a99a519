-- Each silver row's publication time.
-- uses: versions
SELECT content_type, id, published_at, published_at_ts, published_date, published_month_str, date_key
FROM versions WHERE origin = 'silver'
