SELECT ticker, count(*) AS n_compared, count(*) FILTER (broken) AS n_breaks,
       count(*) FILTER (broken AND n_actions > 0) AS n_breaks_on_actions,
       min(trade_date) FILTER (broken) AS first_break,
       max(trade_date) FILTER (broken) AS last_break,
       product(adj_factor / (1 + hfq_ret)) AS drift
FROM (SELECT *, abs(adj_factor - (1 + hfq_ret)) > 3e-3 AS broken FROM ${compared_bars})
WHERE ordinal > 0 AND adj_factor > 0 AND 1 + hfq_ret > 0
GROUP BY ticker
