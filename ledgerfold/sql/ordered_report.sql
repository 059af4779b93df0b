-- The ordered report.
SELECT * REPLACE (
    if(level_id & 4 > 0, 'Total', legal_entity) AS legal_entity,
    if(level_id & 2 > 0, 'Total', counter_party) AS counter_party,
    if(level_id & 1 > 0, 'Total', tier::VARCHAR) AS tier
)
FROM ${ordered_rows}
