WITH $valid_feeds,
grid AS (
    SELECT *, unnest([0, 2, 5]) AS min_volume FROM (
        SELECT *, unnest([1, 2, 5, 10]) AS ratio_percent
        FROM (SELECT unnest([5, 20, 100]) AS frame_ticks)
    )
),
frames AS (
    SELECT *, avg(asset_price) OVER frame AS mean_price,
        stddev_pop(asset_price) OVER frame AS deviation
    FROM (SELECT *, unnest([5, 20, 100]) AS frame_ticks FROM ticks)
    WINDOW frame AS (
        PARTITION BY frame_ticks, asset_ticker ORDER BY fact_timestamp, seq
        ROWS frame_ticks - 1 PRECEDING
    )
),
verdicts AS (
    SELECT *, deviation > ratio_percent / 100 * mean_price AND traded_volume > min_volume AS flagged
    FROM grid LEFT JOIN frames USING (frame_ticks)
)
SELECT frame_ticks, ratio_percent, min_volume, count(*) FILTER (flagged) AS flagged_ticks,
    count(DISTINCT asset_ticker) FILTER (flagged) AS flagged_assets,
    flagged_ticks / nullif(count(seq), 0) AS flagged_share
FROM verdicts GROUP BY frame_ticks, ratio_percent, min_volume
