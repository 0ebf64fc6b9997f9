WITH moves AS (
    SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS ret
    FROM ${adjusted_values}
)
SELECT ticker, trade_date, adj_close,
       CASE WHEN count(*) OVER m = 20 THEN avg(adj_close) OVER m END AS mean_20,
       max(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 249 PRECEDING) AS high_250,
       CASE WHEN count(ret) OVER m = 20 THEN stddev_samp(ret) OVER m END AS volatility_20
FROM moves
WINDOW m AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
