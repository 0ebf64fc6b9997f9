SELECT ticker, date_trunc('week', trade_date)::DATE AS week_start,
       max(trade_date) AS last_date, count(*) AS n_bars,
       first(adj_open ORDER BY trade_date) FILTER (adj_open IS NOT NULL) AS week_open,
       max(adj_high) AS week_high, min(adj_low) AS week_low,
       last(adj_close ORDER BY trade_date) FILTER (adj_close IS NOT NULL) AS week_close,
       sum(adj_volume) AS week_volume
FROM ${adjusted_ohlcv}
GROUP BY ALL
