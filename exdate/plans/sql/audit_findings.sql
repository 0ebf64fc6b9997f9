SELECT ticker,
       coalesce(max(day_text) FILTER (detected AND NOT recorded), '') AS last_missing_date,
       coalesce(string_agg(day_text, '|' ORDER BY day_text) FILTER (detected AND NOT recorded), '')
           AS missing_dates,
       coalesce(string_agg(day_text, '|' ORDER BY day_text) FILTER (detected), '') AS all_dates
FROM (SELECT *, strftime(trade_date, '%Y%m%d') AS day_text FROM ${recorded_divergence})
GROUP BY ticker
