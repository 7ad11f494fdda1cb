WITH $post_words
SELECT asset_ticker AS asset_tag, ticker AS mentioned_ticker, count(*) AS posts,
    avg(valid_score) AS mean_score, asset_ticker = ticker AS is_own_asset
FROM (SELECT asset_ticker, valid_score, unnest(list_distinct(words)) AS word FROM post_words)
JOIN tracked_assets ON word = lower(keyword)
WHERE asset_ticker IS NOT NULL GROUP BY asset_ticker, ticker
