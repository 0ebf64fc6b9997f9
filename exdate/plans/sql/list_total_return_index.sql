WITH held AS (
    SELECT *, date_trunc('month', trade_date)::DATE AS month_start
    FROM ${usable_bars} JOIN (SELECT DISTINCT * FROM ticker_lists) USING (ticker)
), daily AS (SELECT list_id, month_start, trade_date, avg(adj_factor) AS f FROM held GROUP BY ALL)
SELECT list_id, month_start, n_days, n_members, month_growth,
       1000 * product(month_growth) OVER (PARTITION BY list_id ORDER BY month_start) AS index_level
FROM (
    SELECT list_id, month_start, count(*) AS n_days, product(f) AS month_growth
    FROM daily GROUP BY ALL
) JOIN (
    SELECT list_id, month_start, count(DISTINCT ticker) AS n_members FROM held GROUP BY ALL
) USING (list_id, month_start)
