WITH earlier AS (SELECT * FROM daily_bars WHERE loaded_at < TIMESTAMP '2024-12-01'),
stored AS (
    WITH daily_bars AS (SELECT * FROM earlier)
    SELECT * FROM ${adjust_prices}
)
SELECT ticker, trade_date, if(o.ordinal IS NULL, 'inserted', 'updated') AS change_kind,
       n.close_price, n.prev_close, n.true_pct, n.adj_factor
FROM ${adjust_prices} n LEFT JOIN stored o USING (ticker, trade_date)
WHERE o.ordinal IS NULL
   OR (o.close_price IS NULL) != (n.close_price IS NULL)
   OR (o.prev_close IS NULL) != (n.prev_close IS NULL)
   OR (o.adj_factor IS NULL) != (n.adj_factor IS NULL)
   OR abs(o.close_price - n.close_price) > 1e-9
   OR abs(o.prev_close - n.prev_close) > 1e-9
   OR abs(o.adj_factor - n.adj_factor) > 1e-9
