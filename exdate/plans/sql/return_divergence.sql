WITH bars AS (
    SELECT * FROM ${current_series}
    QUALIFY count(DISTINCT series) OVER (PARTITION BY ticker) = 3
), aligned AS (
    SELECT ticker, trade_date,
           r.close_price AS raw_close, h.close_price AS hfq_close, q.close_price AS qfq_close
    FROM (SELECT * FROM bars WHERE series = 'raw') r
    LEFT JOIN (SELECT * FROM bars WHERE series = 'hfq') h USING (ticker, trade_date)
    LEFT JOIN (SELECT * FROM bars WHERE series = 'qfq') q USING (ticker, trade_date)
)
SELECT * FROM ${flags_of_aligned}
