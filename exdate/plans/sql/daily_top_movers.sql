SELECT trade_date, side, place::INT AS place, ticker, true_pct, n_actions > 0 AS has_action
FROM (
    SELECT *, 'gainer' AS side,
           row_number() OVER (PARTITION BY trade_date ORDER BY true_pct DESC, ticker) AS place
    FROM ${adjust_prices} WHERE true_pct > 1e-9
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY trade_date ORDER BY true_pct, ticker)
    FROM ${adjust_prices} WHERE true_pct < -1e-9
)
WHERE place <= 10
