SELECT tier,
       count(DISTINCT [legal_entity, counter_party]) AS summary_rows,
       max(rating) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM ${tiered_invoices}
GROUP BY tier
