"""Input data quality checks and report-to-ledger reconciliations."""
