SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY ex_date) - 1 AS seq,
       ex_date, cash_per_10, shares_per_10
FROM ${coalesce_by_ex_date}
