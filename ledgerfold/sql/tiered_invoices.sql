-- Every invoice, with its smallest tier or null.
SELECT invoices.*, tier FROM invoices LEFT JOIN ${smallest_tiers} USING (counter_party)
