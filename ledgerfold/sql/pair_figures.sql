-- The three measures per pair; a sum is null without an invoice of its status.
SELECT legal_entity, counter_party,
       max(rating) AS max_rating_by_counterparty,
       sum(coalesce(value, 0)) FILTER (status = 'ARAP') AS sum_value_arap,
       sum(coalesce(value, 0)) FILTER (status = 'ACCR') AS sum_value_accr
FROM invoices
GROUP BY legal_entity, counter_party
