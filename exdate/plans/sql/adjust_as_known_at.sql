(WITH cutoff AS (SELECT DATE '2023-01-01' AS cutoff_date) SELECT * FROM ${adjusted_at_cutoff})
UNION ALL
(WITH cutoff AS (SELECT DATE '2024-01-01' AS cutoff_date) SELECT * FROM ${adjusted_at_cutoff})
UNION ALL
(WITH cutoff AS (SELECT DATE '2025-01-01' AS cutoff_date) SELECT * FROM ${adjusted_at_cutoff})
