SELECT a.*
FROM ${default_amounts} a JOIN ${trading_bounds} USING (ticker)
WHERE ex_date BETWEEN first_date AND last_date
