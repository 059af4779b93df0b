SELECT 'ledger' AS source, *, NULL::TIMESTAMP AS changed_at FROM invoices
UNION ALL
SELECT 'bundle', * EXCLUDE (bundle_id), NULL FROM ${bundled_invoices}
UNION ALL
SELECT 'feed', invoice_id, legal_entity, counter_party, rating, status, value, changed_at
FROM invoice_changes
WHERE op = 'insert'
