SELECT b.*, p.back_factor, p.forward_factor
FROM ${current_bars} b
ASOF JOIN ${factor_periods} p ON b.ticker = p.ticker AND b.trade_date >= p.valid_from
