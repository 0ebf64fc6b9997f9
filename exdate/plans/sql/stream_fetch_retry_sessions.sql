WITH marked AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM feed_fetches WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at, fetch_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS session_no
    FROM marked
)
SELECT ticker, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_attempts,
       count(*) FILTER (NOT fetch_ok) AS n_failed,
       last(fetch_ok ORDER BY fetched_at, fetch_id) AS ended_ok
FROM numbered
GROUP BY ticker, session_no
