-- The non-null elements of the bundles.
SELECT bundle_id, item.invoice_id, item.legal_entity, counter_party, item.rating, item.status, item.value
FROM (SELECT bundle_id, counter_party, unnest(invoice_list) AS item FROM invoice_bundles)
WHERE item IS NOT NULL
