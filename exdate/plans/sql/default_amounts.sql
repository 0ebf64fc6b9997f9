SELECT ticker, seq, ex_date,
       CASE WHEN isfinite(cash_per_10) THEN cash_per_10 ELSE 0 END AS cash_per_10,
       CASE WHEN isfinite(shares_per_10) THEN shares_per_10 ELSE 0 END AS shares_per_10
FROM local_actions
