WITH splits AS (SELECT * FROM ${roll_to_trading_day} WHERE 1 + shares_per_10 / 10 > 0)
SELECT ticker, trade_date,
       open_price * forward_factor AS adj_open, high_price * forward_factor AS adj_high,
       low_price * forward_factor AS adj_low, close_price * forward_factor AS adj_close,
       volume_lots * coalesce((SELECT product(1 + shares_per_10 / 10) FROM splits s
                               WHERE s.ticker = b.ticker AND s.trade_date > b.trade_date), 1)
           AS adj_volume
FROM ${factored_bars} b
