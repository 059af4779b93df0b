"""PySpark jobs that build subtotal reports from invoice ledgers."""
