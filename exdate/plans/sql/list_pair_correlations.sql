WITH pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(DISTINCT list_id) AS n_lists
    FROM ticker_lists a JOIN ticker_lists b USING (list_id)
    WHERE a.ticker < b.ticker
    GROUP BY ALL
), bars AS ${usable_bars}
SELECT ticker_a, ticker_b, n_lists, count(*) AS n_days,
       CASE WHEN min(a.adj_factor) < max(a.adj_factor) AND min(b.adj_factor) < max(b.adj_factor)
            THEN corr(a.adj_factor, b.adj_factor)
       END AS correlation
FROM pairs
JOIN bars a ON a.ticker = ticker_a
JOIN bars b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
GROUP BY ticker_a, ticker_b, n_lists HAVING count(*) >= 30
