WITH stats AS (
    SELECT legal_entity, tier,
           coalesce(max(rating), 0) AS max_rating_by_counterparty,
           coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
           coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
    FROM ${tiered_invoices}
    GROUP BY legal_entity, tier
)
SELECT legal_entity, tier,
       array_to_string([
           if(regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
           FOR cell IN [legal_entity, 'Total', tier::VARCHAR,
                        max_rating_by_counterparty::VARCHAR, sum_value_arap::VARCHAR, sum_value_accr::VARCHAR]
       ], ',') AS csv_line
FROM stats
