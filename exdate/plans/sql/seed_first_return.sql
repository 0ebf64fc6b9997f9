SELECT ticker, trade_date, if(ordinal = 0, vendor_pct, simple_return * 100) AS plain_pct
FROM ${plain_returns}
