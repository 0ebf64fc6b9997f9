SELECT ticker, ex_date, max(cash_per_10) AS actual_cash,
       lag(max(cash_per_10)) OVER (PARTITION BY ticker ORDER BY ex_date) AS last_cash
FROM ${default_amounts}
WHERE ex_date IS NOT NULL AND cash_per_10 > 0
GROUP BY ticker, ex_date
QUALIFY last_cash IS NOT NULL AND ex_date >= DATE '2024-01-01'
