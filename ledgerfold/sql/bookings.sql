-- The dated inserts, once each.
SELECT DISTINCT * FROM invoice_changes WHERE op = 'insert' AND changed_at IS NOT NULL
