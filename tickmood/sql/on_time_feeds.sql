$valid_rows,
ticks AS (
    SELECT * FROM valid_ticks WHERE abs(epoch_us(landed_at) - epoch_us(fact_timestamp)) <= 300000000
),
posts AS (
    SELECT * FROM valid_posts WHERE abs(epoch_us(landed_at) - epoch_us(fact_timestamp)) <= 300000000
)
