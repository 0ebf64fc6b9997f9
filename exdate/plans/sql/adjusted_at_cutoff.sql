-- Reads the one-row relation "cutoff", which the enclosing statement defines.
WITH known_bars AS (SELECT * FROM daily_bars WHERE loaded_at < (SELECT cutoff_date FROM cutoff)),
known_actions AS (
    SELECT * FROM local_actions
    WHERE notice_date IS NULL OR notice_date < (SELECT cutoff_date FROM cutoff)
)
SELECT (SELECT cutoff_date FROM cutoff) AS cutoff_date, * FROM (
    WITH daily_bars AS (SELECT * FROM known_bars), local_actions AS (SELECT * FROM known_actions)
    SELECT ticker, trade_date, close_price, n_actions, prev_close, adj_factor
    FROM ${adjust_prices}
)
