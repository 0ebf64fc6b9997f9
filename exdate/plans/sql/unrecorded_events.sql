WITH missing AS (
    SELECT ticker, trade_date, raw_ret, hfq_ret, qfq_ret,
           raw_close / nullif(1 + hfq_ret, 0) AS implied_prev_close,
           (SELECT ex_date FROM local_actions a WHERE a.ticker = d.ticker AND ex_date IS NOT NULL
            ORDER BY abs(d.trade_date - ex_date), ex_date LIMIT 1) AS nearest_ex_date
    FROM ${recorded_divergence} d
    WHERE detected AND NOT recorded
)
SELECT *, (trade_date - nearest_ex_date)::INT AS days_after FROM missing
