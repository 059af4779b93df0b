SELECT bundle_id, counter_party, generate_subscripts(tier_list, 1)::INTEGER AS preference, unnest(tier_list) AS tier
FROM invoice_bundles
