SELECT ticker, missing_dates, all_dates FROM ${audit_findings}
