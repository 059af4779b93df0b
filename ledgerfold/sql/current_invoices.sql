-- The ledger with the change log applied.
WITH latest AS (
    SELECT * FROM ${applicable_changes}
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM invoices ANTI JOIN latest USING (invoice_id)
UNION ALL
SELECT invoice_id, legal_entity, counter_party, rating, status, value, change_id FROM latest WHERE op <> 'delete'
