WITH stats AS (
    SELECT counter_party,
           coalesce(max(rating), 0) AS max_rating_by_counterparty,
           coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
           coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
    FROM invoices
    GROUP BY counter_party
)
SELECT counter_party,
       array_to_string([
           if(regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
           FOR cell IN ['Total', counter_party, 'Total',
                        max_rating_by_counterparty::VARCHAR, sum_value_arap::VARCHAR, sum_value_accr::VARCHAR]
       ], ',') AS csv_line
FROM stats
