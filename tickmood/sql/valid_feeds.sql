$valid_rows,
ticks AS (SELECT * FROM valid_ticks),
posts AS (SELECT * FROM valid_posts)
