SELECT ticker, trade_date, bar_id, row_no, volume_lots, loaded_at,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       CASE WHEN isfinite(vendor_pct) THEN vendor_pct END AS vendor_pct,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price
FROM daily_bars
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, bar_id DESC) = 1
