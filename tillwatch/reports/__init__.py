"""Reports on the ledger, verdicts and profiles: rule performance, fraud distribution and data quality."""
