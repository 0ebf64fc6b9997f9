WITH a AS (
    SELECT d.*, notice_date FROM ${default_amounts} d JOIN local_actions USING (ticker, seq)
)
SELECT ticker, seq, rule_name, ex_date FROM (
    SELECT *, 'no_ex_date' AS rule_name FROM a WHERE ex_date IS NULL
    UNION ALL SELECT *, 'no_amount' FROM a WHERE cash_per_10 = 0 AND shares_per_10 = 0
    UNION ALL SELECT *, 'negative_amount' FROM a WHERE cash_per_10 < 0 OR shares_per_10 < 0
    UNION ALL SELECT *, 'notice_after_ex_date' FROM a WHERE notice_date > ex_date
    UNION ALL SELECT *, 'repeated' FROM a WHERE EXISTS (
        SELECT 1 FROM a earlier
        WHERE earlier.ticker = a.ticker AND earlier.seq < a.seq AND earlier.ex_date = a.ex_date
          AND earlier.cash_per_10 = a.cash_per_10 AND earlier.shares_per_10 = a.shares_per_10)
    UNION ALL SELECT a.*, 'breaks_price'
        FROM a JOIN ${ex_reference_price_ledger} USING (ticker, seq)
        WHERE price_before > 0 AND (price_after IS NULL OR price_after <= 0)
)
