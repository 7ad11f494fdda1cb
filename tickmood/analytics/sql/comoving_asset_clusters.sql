WITH RECURSIVE $valid_feeds, $minute_returns,
moves AS (
    SELECT *, close_price > prior_close AS is_up
    FROM minute_returns WHERE close_price <> prior_close
),
linked AS (
    SELECT a.asset_ticker, b.asset_ticker AS neighbour
    FROM moves AS a JOIN moves AS b USING (minute_start)
    WHERE a.asset_ticker <> b.asset_ticker GROUP BY ALL
    HAVING count(*) >= 30 AND 10 * count(*) FILTER (a.is_up = b.is_up) >= 7 * count(*)
),
reachable AS (
    SELECT DISTINCT asset_ticker, asset_ticker AS member FROM ticks
    UNION
    SELECT reachable.asset_ticker, neighbour
    FROM reachable JOIN linked ON linked.asset_ticker = member
)
SELECT asset_ticker, min(member) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM linked WHERE linked.asset_ticker = reachable.asset_ticker) AS links
FROM reachable GROUP BY asset_ticker
