WITH flags AS (
    SELECT tolerance_bp, ticker, recorded,
           coalesce(abs(hfq_ret - raw_ret) > tolerance_bp / 1e4, false) AS h,
           coalesce(abs(qfq_ret - raw_ret) > tolerance_bp / 1e4, false) AS q
    FROM (SELECT unnest([5, 10, 20, 30, 50, 100, 200]) AS tolerance_bp)
    LEFT JOIN ${recorded_divergence} ON true
)
SELECT tolerance_bp, count(*) FILTER (h AND q) AS n_detected,
       count(*) FILTER (h AND NOT q) AS n_hfq_only, count(*) FILTER (q AND NOT h) AS n_qfq_only,
       count(*) FILTER (h AND q AND recorded) AS n_confirmed,
       count(*) FILTER (h AND q AND NOT recorded) AS n_missing,
       count(*) FILTER (recorded AND NOT (h AND q)) AS n_undetected,
       count(DISTINCT ticker) FILTER (h AND q AND NOT recorded) AS n_tickers_missing
FROM flags
GROUP BY tolerance_bp
