SELECT ticker, trade_date, n_actions,
       if(abs(true_pct / 100 - raw_ret) < 1e-9, 0, abs(true_pct / 100 - raw_ret)) AS expected_gap,
       CASE WHEN expected_gap + hfq_close + qfq_close + hfq_ret + qfq_ret IS NULL
                THEN 'not_comparable'
            WHEN expected_gap <= 3e-3 THEN 'too_small'
            WHEN hfq_flag OR qfq_flag THEN 'one_series'
            ELSE 'no_trace'
       END AS reason
FROM ${compared_bars}
WHERE n_actions > 0 AND NOT detected
