WITH pairs AS (
    SELECT legal_entity, counter_party, coalesce(sum(value) FILTER (status IN ('ARAP', 'ACCR')), 0)::BIGINT AS exposure
    FROM invoices
    WHERE legal_entity <> '' AND counter_party <> ''
    GROUP BY legal_entity, counter_party
)
SELECT a.legal_entity AS entity_a, b.legal_entity AS entity_b, count(*) AS shared_count,
       sum(a.exposure)::BIGINT AS exposure_a, sum(b.exposure)::BIGINT AS exposure_b
FROM pairs AS a JOIN pairs AS b ON a.counter_party = b.counter_party AND a.legal_entity < b.legal_entity
GROUP BY entity_a, entity_b
