SELECT series, period_label, count(*) AS n_rows,
       count(DISTINCT (ticker, trade_date)) AS n_bars, count(DISTINCT ticker) AS n_tickers
FROM (
    SELECT *, unnest([strftime(loaded_at, '%Y-%m'), strftime(loaded_at, '%Y'), 'all'])
                  AS period_label
    FROM ${all_deliveries}
)
GROUP BY series, period_label
