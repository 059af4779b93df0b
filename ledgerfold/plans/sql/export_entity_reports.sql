WITH report AS (
    SELECT grouping(legal_entity, counter_party, tier)::INTEGER AS level_id, legal_entity,
           counter_party AS party, tier AS tier_no,
           coalesce(max(rating), 0) AS max_rating_by_counterparty,
           coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
           coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
    FROM ${tiered_invoices}
    GROUP BY legal_entity, ROLLUP (tier, counter_party)
)
SELECT legal_entity,
       row_number() OVER (
           PARTITION BY legal_entity ORDER BY level_id = 3, tier_no NULLS LAST, level_id, party NULLS LAST
       ) AS row_no,
       level_id,
       if(level_id = 0, party, 'Total') AS counter_party,
       if(level_id = 3, 'Total', tier_no::VARCHAR) AS tier,
       max_rating_by_counterparty, sum_value_arap, sum_value_accr
FROM report
