WITH steps AS (
    SELECT ticker, fetch_id,
           lag(fetch_id) OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS prev_fetch_id
    FROM feed_fetches SEMI JOIN feed_actions USING (fetch_id)
    WHERE fetch_ok
    QUALIFY prev_fetch_id IS NOT NULL
), stated AS (
    SELECT fetch_id AS id, ex_date,
           last(cash_per_10 ORDER BY seq) FILTER (isfinite(cash_per_10)) AS cash,
           last(shares_per_10 ORDER BY seq) FILTER (isfinite(shares_per_10)) AS shares
    FROM feed_actions WHERE ex_date IS NOT NULL GROUP BY ALL
)
SELECT fetch_id, ex_date, ticker, prev_fetch_id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'withdrawn' ELSE 'changed' END
           AS change_kind,
       o.cash AS old_cash, n.cash AS new_cash, o.shares AS old_shares, n.shares AS new_shares
FROM (SELECT * FROM steps JOIN stated ON id = prev_fetch_id) o
FULL JOIN (SELECT * FROM steps JOIN stated ON id = fetch_id) n
    USING (fetch_id, ex_date, ticker, prev_fetch_id)
WHERE change_kind != 'changed'
   OR o.cash IS DISTINCT FROM n.cash OR o.shares IS DISTINCT FROM n.shares
