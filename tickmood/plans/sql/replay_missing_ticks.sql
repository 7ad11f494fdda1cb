WITH $decoded_messages
SELECT event_time AS timestamp, asset AS ticker, price, volume, count(*) AS messages,
    min(broker_time) AS first_broker_time
FROM decoded_messages AS sent
WHERE is_tick AND reason IS NULL AND NOT EXISTS (
    FROM raw_market_prices AS landed
    WHERE landed.timestamp IS NOT DISTINCT FROM sent.event_time
        AND landed.ticker IS NOT DISTINCT FROM sent.asset
        AND landed.price IS NOT DISTINCT FROM sent.price
        AND landed.volume IS NOT DISTINCT FROM sent.volume
)
GROUP BY ALL
