"""Models for missing-value imputation, counterparty clustering and anomaly detection on the ledger."""
