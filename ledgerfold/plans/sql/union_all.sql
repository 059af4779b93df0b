SELECT * FROM invoices UNION ALL SELECT * EXCLUDE (bundle_id) FROM ${bundled_invoices}
