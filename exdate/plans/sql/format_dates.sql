SELECT ticker, seq, coalesce(strftime(ex_date, '%Y%m%d'), '') AS log_text,
       coalesce(strftime(ex_date, '%Y/%m/%d'), '') AS history_text
FROM local_actions
