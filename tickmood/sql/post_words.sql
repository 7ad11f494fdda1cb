$staged_feeds,
post_words AS (
    SELECT *, CASE WHEN score BETWEEN -1 AND 1 THEN score END AS valid_score,
        [lower(word) FOR word IN regexp_extract_all(raw_text, '[\p{L}\p{Nd}]+')] AS words
    FROM staged_posts
)
