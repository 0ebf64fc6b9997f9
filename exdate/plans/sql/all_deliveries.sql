SELECT series, ticker, trade_date, bar_id, row_no, loaded_at,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price
FROM (
    SELECT 'raw' AS series, * FROM daily_bars
    UNION ALL BY NAME SELECT 'hfq' AS series, * FROM hfq_bars
    UNION ALL BY NAME SELECT 'qfq' AS series, * FROM qfq_bars
)
WHERE trade_date IS NOT NULL
