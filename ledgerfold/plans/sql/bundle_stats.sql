SELECT bundle.bundle_id, bundle.counter_party,
       if(len(tier_list) > 0, tier_list[1], 0) AS first_tier,
       count(invoice.bundle_id) AS invoice_count,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM invoice_bundles AS bundle LEFT JOIN ${bundled_invoices} AS invoice ON invoice.bundle_id = bundle.bundle_id
GROUP BY ALL
