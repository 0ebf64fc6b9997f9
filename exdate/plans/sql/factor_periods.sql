WITH starts AS (
    SELECT ticker, trade_date AS valid_from,
           if(ordinal = 0, 1, prior_close / prev_close) AS step_ratio
    FROM ${adjusted_bars}
    WHERE ordinal = 0 OR (n_actions > 0 AND prev_close > 0 AND prior_close > 0)
), periods AS (
    SELECT ticker, valid_from, lead(valid_from) OVER w AS valid_to, step_ratio,
           product(step_ratio) OVER w AS back_factor
    FROM starts
    WINDOW w AS (PARTITION BY ticker ORDER BY valid_from)
)
SELECT *,
       back_factor / arg_max(back_factor, valid_from) OVER (PARTITION BY ticker) AS forward_factor
FROM periods
