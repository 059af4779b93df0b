SELECT grouping(tier, status, rating)::INTEGER AS level_id,
       if(grouping(tier) = 1, 'All', tier::VARCHAR) AS tier,
       if(grouping(status) = 1, 'All', status) AS status,
       if(grouping(rating) = 1, 'All', rating::VARCHAR) AS rating,
       count(*) AS invoice_count,
       max(value) AS max_value,
       coalesce(sum(value), 0)::BIGINT AS sum_value
FROM ${tiered_invoices}
GROUP BY GROUPING SETS ((tier, status, rating), (tier, status), (status), (rating), ())
HAVING count(*) > 0
