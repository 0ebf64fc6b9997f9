WITH marked AS (
    SELECT *, (lag([close_price]) OVER w IS DISTINCT FROM [close_price])::INT AS opens
    FROM (SELECT DISTINCT * FROM ${all_deliveries} WHERE series = 'raw')
    WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY loaded_at, bar_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at, bar_id)::BIGINT
                  AS version_no
    FROM marked
)
SELECT ticker, trade_date, version_no, close_price, count(*) AS n_deliveries,
       min(loaded_at) AS valid_from,
       lead(min(loaded_at)) OVER (PARTITION BY ticker, trade_date ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY ticker, trade_date, version_no, close_price
