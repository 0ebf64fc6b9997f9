SELECT trade_date, count(*) AS n_tickers, count(*) FILTER (adj_factor > 1 + 1e-9) AS n_up,
       count(*) FILTER (adj_factor < 1 - 1e-9) AS n_down, avg(adj_factor) AS mean_factor,
       1000 * product(avg(adj_factor)) OVER (ORDER BY trade_date) AS index_level
FROM ${usable_bars}
GROUP BY trade_date
