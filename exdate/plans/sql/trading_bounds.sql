SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM daily_bars
WHERE trade_date IS NOT NULL
GROUP BY ticker
