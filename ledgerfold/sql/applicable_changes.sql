-- The invoice changes that can be applied.
SELECT * FROM invoice_changes WHERE changed_at IS NOT NULL AND op IN ('insert', 'update', 'delete')
