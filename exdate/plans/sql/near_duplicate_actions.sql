SELECT ticker, a.seq AS seq_a, b.seq AS seq_b, a.ex_date AS ex_date_a, b.ex_date AS ex_date_b,
       abs(a.ex_date - b.ex_date)::INT AS days_apart, cash_per_10, shares_per_10
FROM ${default_amounts} a JOIN ${default_amounts} b USING (ticker, cash_per_10, shares_per_10)
WHERE a.seq < b.seq AND days_apart <= 5 AND (cash_per_10 != 0 OR shares_per_10 != 0)
