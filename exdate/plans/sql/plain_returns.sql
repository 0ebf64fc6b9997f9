WITH filled AS (
    SELECT *, last_value(close_price IGNORE NULLS)
                  OVER (PARTITION BY ticker ORDER BY trade_date) AS known_close
    FROM ${current_bars}
)
SELECT *,
       row_number() OVER w - 1 AS ordinal,
       lag(close_price) OVER w AS prior_close,
       known_close / nullif(lag(known_close) OVER w, 0) - 1 AS simple_return
FROM filled
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
