SELECT ticker, trade_date,
       CASE WHEN EXISTS (SELECT 1 FROM ${refresh_actions} a
                         WHERE a.ticker = d.ticker AND a.ex_date = d.trade_date) THEN 'recorded'
            WHEN n_actions > 0 THEN 'rolled'
            ELSE 'open'
       END AS outcome,
       adj_factor AS new_factor,
       coalesce(abs(adj_factor - (1 + hfq_ret)) <= 3e-3, false) AS matches_vendor
FROM ${recorded_divergence} d JOIN ${adjusted_after_refresh} USING (ticker, trade_date)
WHERE detected AND NOT recorded
