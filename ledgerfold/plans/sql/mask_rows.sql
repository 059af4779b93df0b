SELECT * FROM invoices WHERE status = 'ARAP'
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL FROM invoices WHERE status IS DISTINCT FROM 'ARAP'
