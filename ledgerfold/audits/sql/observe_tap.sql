SELECT legal_entity,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM invoices
GROUP BY legal_entity
