"""Readers and writers for ledger tables, CSV files, stored results and shared scratch space."""
