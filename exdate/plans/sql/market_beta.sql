WITH moves AS (SELECT ticker, trade_date, adj_factor - 1 AS y FROM ${usable_bars})
SELECT ticker, count(*) AS n_days,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM moves JOIN (SELECT trade_date, avg(y) AS x FROM moves GROUP BY ALL) USING (trade_date)
GROUP BY ticker HAVING count(*) >= 30
