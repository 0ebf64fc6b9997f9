WITH refreshed AS ${refresh_actions}
SELECT * FROM (
    WITH local_actions AS (SELECT * FROM refreshed)
    SELECT * FROM ${adjust_prices}
)
