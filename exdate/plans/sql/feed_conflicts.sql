WITH stated AS (
    SELECT * FROM (
        UNPIVOT (SELECT * EXCLUDE (notice_date, plan_text) FROM ${union_actions})
        ON cash_per_10, shares_per_10 INTO NAME field_name VALUE amount
    )
    QUALIFY row_number() OVER (
        PARTITION BY source, ticker, ex_date, field_name ORDER BY seq DESC) = 1
)
SELECT ticker, ex_date, field_name, l.amount AS local_value, f.amount AS feed_value, fetch_id
FROM stated l JOIN stated f USING (ticker, ex_date, field_name)
JOIN ${latest_fetches} USING (ticker)
WHERE l.source = 'local' AND f.source = 'feed' AND l.amount != f.amount
