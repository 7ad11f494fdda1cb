WITH $post_words,
worths AS (
    SELECT seq, CASE WHEN previous = 'not' THEN -valence ELSE valence END AS worth
    FROM (
        SELECT seq, unnest(words) AS term, unnest(list_prepend('', words)) AS previous
        FROM post_words
    )
    JOIN sentiment_lexicon USING (term)
)
SELECT seq, asset_ticker, count(worth) AS hits, coalesce(avg(worth), 0) AS text_score,
    text_score - valid_score AS score_gap
FROM post_words LEFT JOIN worths USING (seq) GROUP BY seq, asset_ticker, valid_score
