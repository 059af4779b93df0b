SELECT legal_entity, counter_party, tier,
       max(rating) AS max_rating_in_pair,
       max(max(rating)) OVER (PARTITION BY counter_party) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM ${tiered_invoices}
GROUP BY legal_entity, counter_party, tier
