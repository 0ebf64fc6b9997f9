WITH RECURSIVE bars AS (SELECT * FROM ${current_bars} WHERE close_price > 0 AND volume_lots > 0),
shared AS (
    SELECT a.ticker, b.ticker AS other, trade_date
    FROM bars a JOIN bars b USING (trade_date, close_price, volume_lots)
    WHERE a.ticker != b.ticker
    QUALIFY count(*) OVER (PARTITION BY a.ticker, b.ticker) >= 10
), links AS (SELECT DISTINCT ticker, other FROM shared),
reach AS (
    SELECT ticker, other FROM links
    UNION SELECT r.ticker, l.other FROM reach r JOIN links l ON l.ticker = r.other
)
SELECT * FROM (
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
) JOIN (
    SELECT ticker, count(DISTINCT other) AS n_links, count(DISTINCT trade_date) AS n_shared_days
    FROM shared GROUP BY ticker
) USING (ticker)
