SELECT ticker, trade_date, close_price, adj_factor,
       CASE WHEN NOT bool_or(ordinal > 0 AND adj_factor IS NULL) OVER w
            THEN first_value(close_price) OVER w * product(if(ordinal > 0, adj_factor, 1)) OVER w
       END AS hfq_close
FROM ${adjust_prices}
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
