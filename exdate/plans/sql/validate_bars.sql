WITH bars AS (
    SELECT DISTINCT bar_id, ticker, trade_date, volume_lots,
           CASE WHEN isfinite(close_price) THEN close_price END AS c,
           CASE WHEN isfinite(high_price) THEN high_price END AS h,
           CASE WHEN isfinite(low_price) THEN low_price END AS l
    FROM daily_bars
)
SELECT bar_id, rule_name, ticker, trade_date FROM (
    SELECT *, 'no_date' AS rule_name FROM bars WHERE trade_date IS NULL
    UNION ALL SELECT *, 'no_close' FROM bars WHERE c IS NULL
    UNION ALL SELECT *, 'close_not_positive' FROM bars WHERE c <= 0
    UNION ALL SELECT *, 'high_below_low' FROM bars WHERE h < l
    UNION ALL SELECT *, 'close_outside_range' FROM bars WHERE l <= h AND c NOT BETWEEN l AND h
    UNION ALL SELECT *, 'negative_volume' FROM bars WHERE volume_lots < 0
)
