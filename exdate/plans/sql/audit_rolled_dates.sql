SELECT ticker,
       coalesce(max(day_text) FILTER (detected AND n_actions = 0), '') AS last_missing_date,
       coalesce(string_agg(day_text, '|' ORDER BY day_text) FILTER (detected AND n_actions = 0), '')
           AS missing_dates,
       coalesce(string_agg(day_text, '|' ORDER BY day_text) FILTER (detected), '') AS all_dates,
       count(*) FILTER (detected AND NOT recorded AND n_actions > 0) AS n_cleared
FROM (SELECT *, strftime(trade_date, '%Y%m%d') AS day_text FROM ${compared_bars})
GROUP BY ticker
