SELECT grouping(legal_entity, counter_party, tier)::INTEGER AS level_id,
       if(grouping(legal_entity) = 1, 'Total', legal_entity) AS legal_entity,
       if(grouping(counter_party) = 1, 'Total', counter_party) AS counter_party,
       if(grouping(tier) = 1, 'Total', tier::VARCHAR) AS tier,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM ${current_invoices} JOIN ${smallest_tiers} USING (counter_party)
GROUP BY GROUPING SETS (
    (legal_entity, counter_party, tier), (legal_entity, counter_party), (legal_entity, tier),
    (legal_entity), (tier), ()
)
HAVING count(*) > 0
