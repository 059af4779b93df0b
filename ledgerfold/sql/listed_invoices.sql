-- The invoices of listed counterparties, with their smallest tier.
SELECT invoices.*, tier FROM invoices JOIN ${smallest_tiers} USING (counter_party)
