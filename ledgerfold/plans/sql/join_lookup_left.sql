SELECT invoices.*, tier FROM invoices LEFT JOIN tiers USING (counter_party)
