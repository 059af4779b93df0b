SELECT legal_entity, old_tier, new_tier,
       count(*) AS invoice_count,
       count(DISTINCT counter_party) AS counterparties,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM ${retiered_invoices}
GROUP BY legal_entity, old_tier, new_tier
