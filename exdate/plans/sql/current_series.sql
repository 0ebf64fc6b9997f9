SELECT *, min(loaded_at) OVER (PARTITION BY series, ticker, trade_date) AS first_loaded_at
FROM ${all_deliveries}
QUALIFY row_number() OVER (
    PARTITION BY series, ticker, trade_date ORDER BY loaded_at DESC, bar_id DESC) = 1
