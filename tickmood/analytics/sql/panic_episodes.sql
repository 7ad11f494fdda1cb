WITH $valid_feeds, $signals,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asset_ticker ORDER BY fact_timestamp, seq) AS position
    FROM signals
),
openings AS (
    SELECT asset_ticker, seq AS start_seq, fact_timestamp AS started_at, position AS opens,
        min(position) FILTER (band = 'quiet') OVER later AS closes,
        min(fact_timestamp) FILTER (band = 'quiet') OVER later AS ended_at
    FROM numbered WHERE band <> 'middle'
    WINDOW later AS (PARTITION BY asset_ticker ORDER BY position DESC)
    QUALIFY band = 'panic' AND lead(band) OVER later IS DISTINCT FROM 'panic'
)
SELECT asset_ticker, start_seq, started_at, ended_at, count(*) AS ticks,
    max(market_panic_index) AS peak_panic
FROM openings JOIN numbered USING (asset_ticker)
WHERE position >= opens AND (closes IS NULL OR position < closes) GROUP BY ALL
