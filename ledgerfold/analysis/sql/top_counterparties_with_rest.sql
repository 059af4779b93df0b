WITH places AS (
    SELECT legal_entity AS entity, counter_party AS party,
           least(11, row_number() OVER (
               PARTITION BY legal_entity ORDER BY coalesce(sum_value_arap, 0) DESC, counter_party NULLS LAST
           ))::INTEGER AS place
    FROM ${pair_figures}
)
SELECT legal_entity, place, if(place <= 10, min(counter_party), NULL) AS counter_party,
       count(DISTINCT [party]) AS counterparties,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM invoices JOIN places ON entity IS NOT DISTINCT FROM legal_entity AND party IS NOT DISTINCT FROM counter_party
GROUP BY legal_entity, place
