"""Change data capture (CDC) processing for invoices and tiers, and historical reporting."""
