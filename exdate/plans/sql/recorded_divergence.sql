SELECT *,
       EXISTS (SELECT 1 FROM local_actions a WHERE a.ticker = d.ticker AND a.ex_date = d.trade_date)
           AS recorded
FROM ${return_divergence} d
