WITH refreshed AS ${refresh_actions}
SELECT ticker, coalesce(status, 'not_fetched') AS status,
       coalesce(n_history, 0) AS n_history, coalesce(n_bars, 0) AS n_bars,
       coalesce(n_action_bars, 0) AS n_action_bars, min_factor, max_factor, n_missing,
       last_missing_date
FROM (SELECT DISTINCT ticker FROM ticker_lists)
LEFT JOIN ${refresh_status} USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS n_history FROM refreshed GROUP BY ticker) USING (ticker)
LEFT JOIN (
    SELECT ticker, count(*) AS n_bars, count(*) FILTER (n_actions > 0) AS n_action_bars,
           min(adj_factor) AS min_factor, max(adj_factor) AS max_factor
    FROM ${adjusted_after_refresh} GROUP BY ticker
) USING (ticker)
LEFT JOIN (
    WITH local_actions AS (SELECT * FROM refreshed)
    SELECT ticker, last_missing_date, n_missing
    FROM ${audit_actions} LEFT JOIN (
        SELECT ticker, count(*) FILTER (detected AND NOT recorded) AS n_missing
        FROM ${recorded_divergence} GROUP BY ticker
    ) USING (ticker)
) USING (ticker)
