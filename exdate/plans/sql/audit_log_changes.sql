WITH audited AS (SELECT * FROM ${audit_findings} SEMI JOIN ticker_lists USING (ticker)),
pieces AS (
    SELECT ticker, 'old' AS side, unnest(string_split(missing_dates, '|')) AS piece
    FROM audit_log SEMI JOIN audited USING (ticker)
    UNION ALL SELECT ticker, 'new', unnest(string_split(missing_dates, '|')) FROM audited
    UNION ALL SELECT ticker, 'all', unnest(string_split(all_dates, '|')) FROM audited
), entries AS (
    SELECT ticker, trim(piece, ' ') AS date_text, list(side) AS sides FROM pieces GROUP BY ALL
)
SELECT ticker, date_text,
       CASE WHEN 'old' NOT IN sides THEN 'new'
            WHEN 'new' IN sides THEN 'open'
            WHEN 'all' IN sides THEN 'recorded'
            ELSE 'not_detected'
       END AS change_kind
FROM entries
WHERE date_text != '' AND ('old' IN sides OR 'new' IN sides)
