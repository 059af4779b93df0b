SELECT bundle_id, element_no::INTEGER AS element_no, item.invoice_id, item.legal_entity, counter_party,
       item.rating, item.status, item.value, tier_list[1] AS tier
FROM (SELECT *, unnest(invoice_list) AS item, generate_subscripts(invoice_list, 1) AS element_no FROM invoice_bundles)
