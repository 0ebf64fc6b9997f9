WITH monthly AS (
    SELECT ticker, try_cast(period_label || '-01' AS DATE) AS month_start,
           unnest(['total', 'price']) AS basis, unnest([total_growth, price_growth]) AS growth
    FROM ${period_total_returns}
    WHERE period_label LIKE '%-%'
), signals AS (
    SELECT basis, ticker, m.month_start, round(product(growth), 8) AS signal
    FROM (SELECT DISTINCT month_start FROM monthly) m
    JOIN monthly p ON datediff('month', p.month_start, m.month_start) BETWEEN 1 AND 6
    GROUP BY ALL
    HAVING count(*) = 6
), members AS (
    SELECT *, (5 * (row_number() OVER (PARTITION BY basis, month_start ORDER BY signal, ticker) - 1)
               // count(*) OVER (PARTITION BY basis, month_start) + 1)::INT AS quintile
    FROM signals
), portfolios AS (
    SELECT m.basis, m.month_start, m.quintile, count(*) AS n_tickers,
           count(*) - count(before.ticker) AS n_entered, avg(coalesce(growth, 1)) AS month_growth
    FROM members m
    LEFT JOIN monthly USING (basis, ticker, month_start)
    LEFT JOIN members before ON before.basis = m.basis AND before.ticker = m.ticker
        AND before.quintile = m.quintile AND before.month_start = m.month_start - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, 1000 * product(month_growth) OVER (PARTITION BY basis, quintile ORDER BY month_start)
              AS index_level
FROM portfolios
