WITH bar_days AS (
    SELECT ticker, trade_date, list(DISTINCT series) AS found FROM ${all_deliveries} GROUP BY ALL
)
SELECT ticker,
       min(trade_date) FILTER ('raw' IN found) AS first_date,
       max(trade_date) FILTER ('raw' IN found) AS last_date,
       count(*) FILTER ('raw' IN found) AS n_raw,
       count(*) FILTER ('hfq' IN found) AS n_hfq,
       count(*) FILTER ('qfq' IN found) AS n_qfq,
       count(*) FILTER ('raw' IN found AND 'hfq' NOT IN found) AS n_without_hfq,
       count(*) FILTER ('raw' IN found AND 'qfq' NOT IN found) AS n_without_qfq,
       count(*) FILTER ('raw' NOT IN found) AS n_vendor_only,
       n_raw > 0 AND n_hfq > 0 AND n_qfq > 0 AS auditable
FROM bar_days
GROUP BY ticker
