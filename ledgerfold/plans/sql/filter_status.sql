SELECT * FROM invoices WHERE status = 'ARAP'
