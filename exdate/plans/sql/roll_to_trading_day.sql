SELECT a.*, b.trade_date
FROM ${actions_in_range} a
ASOF JOIN (SELECT DISTINCT ticker, trade_date FROM daily_bars WHERE trade_date IS NOT NULL) b
    ON a.ticker = b.ticker AND a.ex_date <= b.trade_date
