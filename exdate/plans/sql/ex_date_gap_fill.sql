WITH bars AS ${adjusted_bars},
drops AS (
    SELECT *, lead(ordinal) OVER (PARTITION BY ticker ORDER BY ordinal) AS next_action
    FROM bars WHERE n_actions > 0
    QUALIFY prev_close > 0 AND prev_close < prior_close
)
SELECT d.ticker, d.trade_date, d.prior_close AS target_price,
       CASE WHEN count(b.ordinal) > 0 THEN 'filled'
            WHEN next_action IS NOT NULL THEN 'next_action'
            ELSE 'open'
       END AS outcome,
       min(b.trade_date) AS fill_date, min(b.ordinal - d.ordinal) AS bars_to_fill
FROM drops d LEFT JOIN bars b
    ON b.ticker = d.ticker AND b.ordinal >= d.ordinal AND b.close_price >= d.prior_close
   AND coalesce(b.ordinal < next_action, true)
GROUP BY d.ticker, d.trade_date, d.prior_close, next_action
