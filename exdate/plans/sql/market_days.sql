SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
FROM (SELECT DISTINCT trade_date FROM daily_bars WHERE trade_date IS NOT NULL)
