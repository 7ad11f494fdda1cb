$staged_feeds,
ticks AS (SELECT * FROM staged_ticks),
posts AS (SELECT * FROM staged_posts)
