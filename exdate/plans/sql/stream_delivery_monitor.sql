SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS n_deliveries,
       count(DISTINCT ticker) AS n_tickers,
       count(*) FILTER (loaded_at::DATE > trade_date) AS n_late,
       count(*) FILTER (trade_date IS NULL) AS n_undated,
       count(*) FILTER (close_price IS NULL OR NOT isfinite(close_price)) AS n_no_close,
       max(loaded_at::DATE - trade_date)::INT AS max_delay_days
FROM (SELECT DISTINCT ON (bar_id) * FROM daily_bars)
GROUP BY ALL
