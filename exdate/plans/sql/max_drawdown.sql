WITH levels AS (
    SELECT *, max(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak,
           adj_close / peak AS depth
    FROM ${adjusted_values}
), lows AS (
    SELECT *, min(depth) OVER (PARTITION BY ticker) AS trough_level FROM levels
), troughs AS (
    SELECT ticker, trough_level, min(trade_date) AS trough_date, arg_min(peak, trade_date) AS top
    FROM lows WHERE depth - trough_level <= 1e-9 * depth GROUP BY ALL
)
SELECT ticker, trough_level, min(trade_date) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND 1 - trough_level > 1e-9)
           AS recovery_date
FROM troughs JOIN levels USING (ticker)
WHERE top - adj_close <= 1e-9 * top
GROUP BY ticker, trough_level, trough_date
