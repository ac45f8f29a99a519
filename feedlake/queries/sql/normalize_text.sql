-- Each silver row's cleaned texts. Unicode lowers İ to an i and a combining dot; DuckDB does not.
-- uses: union_endpoints
SELECT content_type, id,
    trim(regexp_replace(lower(replace(title, 'İ', 'i.')), '[^a-z0-9\s\v]', ' ', 'g'), ' ') AS title_clean,
    trim(regexp_replace(lower(replace(summary, 'İ', 'i.')), '[^a-z0-9\s\v]', ' ', 'g'), ' ') AS summary_clean,
    trim(concat_ws(' ', title_clean, summary_clean), ' ') AS full_text
FROM union_endpoints
