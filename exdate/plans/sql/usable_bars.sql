SELECT * FROM ${adjusted_bars} WHERE ordinal > 0 AND adj_factor > 0
