WITH counted AS (
    SELECT *, (SELECT count(*) FROM feed_actions a WHERE a.fetch_id = f.fetch_id) AS n_rows
    FROM ${latest_fetches} f
)
SELECT ticker, fetch_id,
       CASE WHEN NOT fetch_ok THEN 'fetch_failed' WHEN n_rows = 0 THEN 'no_records' ELSE 'updated'
       END AS status,
       if(fetch_ok, n_rows, 0) AS n_downloaded,
       (SELECT count(*) FROM local_actions a WHERE a.ticker = f.ticker) AS n_before,
       (SELECT count(*) FROM ${refresh_actions} a WHERE a.ticker = f.ticker) AS n_after
FROM counted f
