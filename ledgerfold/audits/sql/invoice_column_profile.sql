WITH cells(column_name, number, text) AS (
    SELECT 'invoice_id', invoice_id, invoice_id::VARCHAR FROM invoices
    UNION ALL SELECT 'legal_entity', 0, legal_entity FROM invoices
    UNION ALL SELECT 'counter_party', 0, counter_party FROM invoices
    UNION ALL SELECT 'rating', rating, rating::VARCHAR FROM invoices
    UNION ALL SELECT 'status', 0, status FROM invoices
    UNION ALL SELECT 'value', value, value::VARCHAR FROM invoices
),
counts AS (SELECT *, count(*) AS n FROM cells WHERE text IS NOT NULL GROUP BY ALL)
SELECT column_name,
       (SELECT count(*) FROM invoices) AS row_count,
       ((SELECT count(*) FROM invoices) - coalesce(sum(n), 0))::BIGINT AS null_count,
       coalesce(sum(n) FILTER (text = ''), 0)::BIGINT AS empty_count,
       count(text) AS distinct_count,
       first(text ORDER BY number, text) AS min_value,
       last(text ORDER BY number, text) AS max_value,
       first(text ORDER BY n DESC, number, text) AS top_value,
       coalesce(max(n), 0) AS top_count
FROM (SELECT unnest(['invoice_id', 'legal_entity', 'counter_party', 'rating', 'status', 'value']) AS column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
