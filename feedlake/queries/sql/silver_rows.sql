-- Every silver row with its instants.
-- uses: union_endpoints, instants
SELECT r.*, published.instant AS published_at_ts, updated.instant AS updated_at_ts
FROM union_endpoints r
LEFT JOIN instants published ON published.time_text = published_at
LEFT JOIN instants updated ON updated.time_text = updated_at
