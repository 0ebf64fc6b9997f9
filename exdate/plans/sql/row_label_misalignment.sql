WITH labelled AS (
    SELECT * FROM ${current_series}
    QUALIFY row_number() OVER (PARTITION BY series, ticker, row_no ORDER BY trade_date DESC) = 1
), by_label AS (
    WITH aligned AS (
        SELECT ticker, r.trade_date,
               h.trade_date != r.trade_date OR q.trade_date != r.trade_date AS shifted,
               r.close_price AS raw_close, h.close_price AS hfq_close, q.close_price AS qfq_close
        FROM ${current_bars} r
        LEFT JOIN (SELECT * FROM labelled WHERE series = 'hfq') h USING (ticker, row_no)
        LEFT JOIN (SELECT * FROM labelled WHERE series = 'qfq') q USING (ticker, row_no)
    )
    SELECT * FROM ${flags_of_aligned}
)
SELECT ticker, count(*) AS n_bars, count(*) FILTER (shifted) AS n_shifted,
       count(*) FILTER (d.detected) AS n_by_date, count(*) FILTER (l.detected) AS n_by_label,
       count(*) FILTER (d.detected AND l.detected) AS n_both
FROM ${return_divergence} d JOIN by_label l USING (ticker, trade_date)
GROUP BY ticker
