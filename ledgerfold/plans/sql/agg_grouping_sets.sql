SELECT (4 * grouping(legal_entity) + 2 + grouping(tier))::INTEGER AS level_id,
       if(grouping(legal_entity) = 1, 'Total', legal_entity) AS legal_entity,
       'Total' AS counter_party,
       if(grouping(tier) = 1, 'Total', tier::VARCHAR) AS tier,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM ${tiered_invoices}
GROUP BY CUBE (legal_entity, tier)
HAVING count(*) > 0
