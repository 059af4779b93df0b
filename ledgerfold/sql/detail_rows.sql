-- The ordered report's detail.
SELECT legal_entity, counter_party, tier, max_rating_by_counterparty, sum_value_arap, sum_value_accr
FROM ${pair_figures} LEFT JOIN tiers USING (counter_party)
WHERE legal_entity <> '' AND counter_party <> ''
