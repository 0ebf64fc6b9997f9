WITH action_bars AS (
    SELECT ticker, ordinal, if(bool_or(shares_per_10 > 0), 'shares', 'cash') AS event_kind
    FROM ${roll_to_trading_day} JOIN ${plain_returns} USING (ticker, trade_date)
    GROUP BY ticker, ordinal
), bars AS (
    SELECT *, adj_factor - avg(adj_factor) OVER (PARTITION BY trade_date) AS excess
    FROM ${usable_bars}
), means AS (
    SELECT event_kind, (b.ordinal - e.ordinal)::INT AS bar_offset, count(*) AS n_obs,
           avg(excess) AS mean_excess
    FROM action_bars e JOIN bars b USING (ticker)
    WHERE abs(b.ordinal - e.ordinal) <= 10
    GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (PARTITION BY event_kind ORDER BY bar_offset) AS cum_excess
FROM means
