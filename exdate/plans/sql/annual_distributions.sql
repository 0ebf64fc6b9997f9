WITH yearly AS (
    SELECT ticker, year(ex_date)::INT AS ex_year, count(*) AS n_actions,
           sum(cash) AS total_cash_per_10, product(1 + shares / 10) AS share_multiple
    FROM (
        SELECT DISTINCT ticker, ex_date, if(cash_per_10 > 0, cash_per_10, 0) AS cash,
               if(shares_per_10 > 0, shares_per_10, 0) AS shares
        FROM ${refresh_actions} WHERE ex_date IS NOT NULL
    )
    GROUP BY ALL
), runs AS (
    SELECT y.ticker, y.ex_year
    FROM yearly y JOIN yearly p
        ON p.ticker = y.ticker AND p.ex_year <= y.ex_year AND p.total_cash_per_10 > 0
    QUALIFY row_number() OVER (PARTITION BY y.ticker, y.ex_year ORDER BY p.ex_year DESC)
            = y.ex_year - p.ex_year + 1
)
SELECT *, (SELECT count(*) FROM runs r WHERE r.ticker = y.ticker AND r.ex_year = y.ex_year)
              AS paying_streak
FROM yearly y
