SELECT *,
       sum_value_arap / nullif(sum(sum_value_arap) OVER (PARTITION BY legal_entity), 0) AS share_of_entity,
       sum_value_arap / nullif(sum(sum_value_arap) OVER (PARTITION BY counter_party), 0) AS share_of_counterparty,
       sum_value_arap / nullif(sum(sum_value_arap) OVER (PARTITION BY tier), 0) AS share_of_tier,
       sum_value_arap / nullif(sum(sum_value_arap) OVER (), 0) AS share_of_total
FROM (
    SELECT legal_entity, counter_party, tier, coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap
    FROM ${tiered_invoices}
    GROUP BY legal_entity, counter_party, tier
)
