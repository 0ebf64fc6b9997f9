SELECT ticker, last_missing_date FROM ${audit_findings}
