SELECT ticker, seq, row_number() OVER (PARTITION BY ticker ORDER BY seq) - 1 AS row_label
FROM local_actions
