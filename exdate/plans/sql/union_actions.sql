SELECT ticker, seq, ex_date,
       CASE WHEN isfinite(cash_per_10) THEN cash_per_10 END AS cash_per_10,
       CASE WHEN isfinite(shares_per_10) THEN shares_per_10 END AS shares_per_10,
       notice_date, plan_text, source
FROM (
    SELECT *, 'local' AS source FROM local_actions
    UNION ALL BY NAME SELECT *, 'feed' AS source FROM ${read_feed}
)
