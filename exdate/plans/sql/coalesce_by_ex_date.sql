SELECT ticker, ex_date,
       last(cash_per_10 ORDER BY source, seq) FILTER (cash_per_10 IS NOT NULL) AS cash_per_10,
       last(shares_per_10 ORDER BY source, seq) FILTER (shares_per_10 IS NOT NULL)
           AS shares_per_10,
       last(notice_date ORDER BY source, seq) FILTER (notice_date IS NOT NULL) AS notice_date,
       last(plan_text ORDER BY source, seq) FILTER (plan_text IS NOT NULL) AS plan_text
FROM ${union_actions}
WHERE ex_date IS NOT NULL
GROUP BY ticker, ex_date
