WITH sides AS (
    SELECT side, ticker, coalesce(strftime(ex_date, '%Y/%m/%d'), '') AS ex_date_text,
           count(*) AS n_rows,
           count(cash_per_10) + count(shares_per_10) + count(notice_date) + count(plan_text)
               AS n_values
    FROM (
        SELECT 'old' AS side, * FROM ${union_actions} WHERE source = 'local'
        UNION ALL BY NAME SELECT 'new' AS side, * FROM ${refresh_actions}
    )
    GROUP BY ALL
)
SELECT ticker, ex_date_text,
       CASE WHEN o.n_rows IS NULL THEN 'added'
            WHEN n.n_rows IS NULL THEN 'dropped'
            WHEN n.n_rows < o.n_rows THEN 'collapsed'
            WHEN n.n_values > o.n_values THEN 'filled'
       END AS change_kind,
       coalesce(o.n_rows, 0) AS n_before, coalesce(n.n_rows, 0) AS n_after
FROM (SELECT * FROM sides WHERE side = 'old') o
FULL JOIN (SELECT * FROM sides WHERE side = 'new') n USING (ticker, ex_date_text)
WHERE change_kind IS NOT NULL
