SELECT ticker, trade_date, adj_factor AS own_factor,
       if(repaired, 1 + hfq_ret, adj_factor) AS final_factor,
       if(repaired, 'vendor', 'own') AS factor_source
FROM (
    SELECT *, n_actions = 0 AND detected AND abs(hfq_ret - qfq_ret) <= 3e-3 AS repaired
    FROM ${adjust_prices} LEFT JOIN ${return_divergence} USING (ticker, trade_date)
)
