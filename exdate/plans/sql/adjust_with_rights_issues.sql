WITH bars AS (
    SELECT *, min(trade_date) OVER (PARTITION BY ticker) AS first_date FROM ${adjust_prices}
), offers AS (
    SELECT r.ticker, b.trade_date,
           list([subscription_price, rights_per_10] ORDER BY ex_date, issue_id) AS offers
    FROM rights_issues r ASOF JOIN bars b ON r.ticker = b.ticker AND r.ex_date <= b.trade_date
    WHERE ex_date >= first_date AND isfinite(rights_per_10) AND rights_per_10 > 0
      AND isfinite(subscription_price) AND subscription_price >= 0
    GROUP BY ALL
), restated AS (
    SELECT *, coalesce(len(offers), 0) AS n_rights,
           list_reduce([[prev_close]] || coalesce(offers, []),
                       lambda p, o: [(p[1] + o[1] * o[2] / 10) / (1 + o[2] / 10)])[1] AS price,
           if(n_rights > 0, (close_price / nullif(price, 0) - 1) * 100, true_pct) AS pct
    FROM bars LEFT JOIN offers USING (ticker, trade_date)
)
SELECT ticker, trade_date, ordinal, close_price, n_actions, n_rights,
       price AS prev_close, pct AS true_pct, pct / 100 + 1 AS adj_factor
FROM restated
