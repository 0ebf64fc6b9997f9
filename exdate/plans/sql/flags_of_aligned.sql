-- Reads the relation "aligned", which the enclosing statement defines.
WITH filled AS (
    SELECT *,
           last_value(raw_close IGNORE NULLS) OVER w AS r,
           last_value(hfq_close IGNORE NULLS) OVER w AS h,
           last_value(qfq_close IGNORE NULLS) OVER w AS q,
           row_number() OVER w = 1 AS is_first
    FROM aligned
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), moves AS (
    SELECT * EXCLUDE (r, h, q, is_first),
           if(is_first, 0, r / nullif(lag(r) OVER w, 0) - 1) AS raw_ret,
           if(is_first, 0, h / nullif(lag(h) OVER w, 0) - 1) AS hfq_ret,
           if(is_first, 0, q / nullif(lag(q) OVER w, 0) - 1) AS qfq_ret
    FROM filled
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT *,
       coalesce(abs(raw_ret - hfq_ret) > 3e-3, false) AS hfq_flag,
       coalesce(abs(raw_ret - qfq_ret) > 3e-3, false) AS qfq_flag,
       hfq_flag AND qfq_flag AS detected
FROM moves
