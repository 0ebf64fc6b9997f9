WITH attempts AS (
    SELECT *, bool_or(fetch_ok) OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC)
                  AS made_good
    FROM feed_fetches
), reasons AS (
    SELECT ticker,
           CASE WHEN f.fetch_id IS NULL THEN 'never_fetched'
                WHEN NOT f.fetch_ok THEN 'last_failed'
                WHEN (SELECT max(fetched_at)::DATE FROM feed_fetches) - f.fetched_at::DATE > 90
                    THEN 'stale'
                WHEN last_missing_date != '' THEN 'open_gap'
           END AS reason,
           (SELECT max(fetched_at)::DATE FROM attempts a WHERE a.ticker = l.ticker AND a.fetch_ok)
               AS last_success_date,
           (SELECT count(*) FROM attempts a WHERE a.ticker = l.ticker AND NOT made_good)
               AS n_failures_since,
           n_lists
    FROM (SELECT ticker, count(DISTINCT list_id) AS n_lists FROM ticker_lists GROUP BY ticker) l
    LEFT JOIN ${latest_fetches} f USING (ticker)
    LEFT JOIN audit_log USING (ticker)
)
SELECT * FROM reasons WHERE reason IS NOT NULL
