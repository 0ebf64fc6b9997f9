SELECT ticker, trade_date FROM ${recorded_divergence} WHERE detected AND NOT recorded
