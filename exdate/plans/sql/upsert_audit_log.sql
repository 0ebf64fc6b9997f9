WITH ticker_lists AS (SELECT ticker FROM daily_bars)
SELECT * FROM ${audit_actions}
