-- The topic keywords, one per row; the lowest priority wins.
SELECT priority, topic, unnest(keywords) AS keyword
FROM (VALUES
    (1, 'launch', ['launch', 'rocket', 'liftoff', 'falcon', 'starship', 'booster']),
    (2, 'science', ['telescope', 'nasa', 'esa', 'james webb', 'jwst', 'mars', 'moon']),
    (3, 'business', ['funding', 'acquisition', 'ipo', 'market', 'revenue', 'contract']),
    (4, 'policy', ['regulation', 'policy', 'government', 'congress', 'law', 'defense'])
) AS rules(priority, topic, keywords)
