WITH grid AS (
    SELECT ticker, trade_date, day_no
    FROM ${trading_bounds} JOIN ${market_days} ON trade_date BETWEEN first_date AND last_date
), priced AS (SELECT * FROM ${adjusted_values} JOIN ${market_days} USING (trade_date))
SELECT g.ticker, g.trade_date,
       EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = g.ticker AND b.trade_date = g.trade_date)
           AS traded,
       p.trade_date AS price_date, p.adj_close, g.day_no - p.day_no AS stale_days
FROM grid g ASOF LEFT JOIN priced p ON g.ticker = p.ticker AND g.trade_date >= p.trade_date
