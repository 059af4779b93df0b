WITH counted AS (
    SELECT *,
           if(legal_entity <> '' AND counter_party <> '', greatest(listings, 1), 0) AS tolerant,
           least(listings, 1) AS strict
    FROM (SELECT *, (SELECT count(*) FROM tiers WHERE counter_party = invoices.counter_party) AS listings FROM invoices)
)
SELECT legal_entity,
       count(*) FILTER (tolerant <> strict) AS disputed_invoices,
       coalesce(sum(value * tolerant) FILTER (status = 'ARAP'), 0)::BIGINT AS tolerant_arap,
       coalesce(sum(value * strict) FILTER (status = 'ARAP'), 0)::BIGINT AS strict_arap,
       coalesce(sum(value * tolerant) FILTER (status = 'ACCR'), 0)::BIGINT AS tolerant_accr,
       coalesce(sum(value * strict) FILTER (status = 'ACCR'), 0)::BIGINT AS strict_accr
FROM counted
GROUP BY legal_entity
