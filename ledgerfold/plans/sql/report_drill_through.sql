SELECT level_id,
       if(level_id & 4 > 0, 'Total', legal_entity) AS legal_entity,
       if(level_id & 2 > 0, 'Total', counter_party) AS counter_party,
       if(level_id & 1 > 0, 'Total', tier::VARCHAR) AS tier,
       invoice_id, rating, status, value
FROM (SELECT *, unnest([0, 1, 2, 3, 6, 7]) AS level_id FROM ${listed_invoices})
