WITH labelled AS (
    SELECT b.*, step_ratio,
           unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all'])
               AS period_label
    FROM ${usable_bars} b
    LEFT JOIN ${factor_periods} p ON p.ticker = b.ticker AND valid_from = trade_date
)
SELECT ticker, period_label, count(*) AS n_bars, count(*) FILTER (n_actions > 0) AS n_action_bars,
       product(adj_factor) AS total_growth, coalesce(product(step_ratio), 1) AS distribution_growth,
       total_growth / distribution_growth AS price_growth
FROM labelled
GROUP BY ticker, period_label
