WITH audited AS (SELECT * FROM ${audit_findings} SEMI JOIN ticker_lists USING (ticker))
SELECT * FROM audited
UNION ALL
SELECT ticker, coalesce(last_missing_date, ''), coalesce(missing_dates, ''), coalesce(all_dates, '')
FROM audit_log ANTI JOIN audited USING (ticker)
