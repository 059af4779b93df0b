SELECT (4 * grouping(legal_entity) + 2 + grouping(tier))::INTEGER AS level_id,
       if(grouping(legal_entity) = 1, 'Total', legal_entity) AS legal_entity,
       if(grouping(tier) = 1, 'Total', tier::VARCHAR) AS tier,
       count(DISTINCT invoice_id) AS distinct_invoices,
       count(DISTINCT counter_party) AS distinct_counterparties,
       quantile_disc(value, 0.5) FILTER (status = 'ARAP') AS median_arap,
       quantile_disc(value, 0.5) FILTER (status = 'ACCR') AS median_accr
FROM ${tiered_invoices}
GROUP BY CUBE (legal_entity, tier)
HAVING count(*) > 0
