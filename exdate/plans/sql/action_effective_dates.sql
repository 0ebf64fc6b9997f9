SELECT ticker, seq, a.ex_date, first_date, last_date,
       CASE WHEN a.ex_date IS NULL THEN 'no_ex_date'
            WHEN first_date IS NULL THEN 'no_bars'
            WHEN a.ex_date < first_date THEN 'before_first_bar'
            WHEN a.ex_date > last_date THEN 'after_last_bar'
            WHEN a.ex_date = trade_date THEN 'on_bar'
            ELSE 'rolled'
       END AS outcome,
       trade_date AS effective_date, (trade_date - a.ex_date)::INT AS days_rolled
FROM local_actions a
LEFT JOIN ${trading_bounds} USING (ticker)
LEFT JOIN ${roll_to_trading_day} USING (ticker, seq)
