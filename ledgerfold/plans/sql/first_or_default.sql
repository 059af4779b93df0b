SELECT bundle_id, counter_party, if(len(tier_list) > 0, tier_list[1], 0) AS first_tier FROM invoice_bundles
