SELECT ticker, trade_date, raw_ret, hfq_ret, qfq_ret, recorded
FROM ${recorded_divergence}
WHERE detected
