SELECT fetch_id, seq, ex_date,
       CASE WHEN isfinite(cash_per_10) THEN cash_per_10 END AS cash_per_10,
       CASE WHEN isfinite(shares_per_10) THEN shares_per_10 END AS shares_per_10,
       notice_date, plan_text, ticker
FROM feed_actions JOIN ${latest_fetches} USING (fetch_id)
WHERE fetch_ok
