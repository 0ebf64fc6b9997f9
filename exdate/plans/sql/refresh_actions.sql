WITH two_sided AS (SELECT ticker FROM ${route_refresh} WHERE route = 'merged')
SELECT * EXCLUDE (source) FROM ${union_actions} ANTI JOIN two_sided USING (ticker)
UNION ALL BY NAME
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ex_date) - 1 AS seq
FROM ${coalesce_by_ex_date} SEMI JOIN two_sided USING (ticker)
