SELECT invoice_id, count(*) AS row_count,
       count(DISTINCT (legal_entity, counter_party, rating, status, value)) AS versions,
       concat_ws(',',
           if(count(DISTINCT [legal_entity]) > 1, 'legal_entity', NULL),
           if(count(DISTINCT [counter_party]) > 1, 'counter_party', NULL),
           if(count(DISTINCT [rating]) > 1, 'rating', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL),
           if(count(DISTINCT [value]) > 1, 'value', NULL)
       ) AS differing_columns
FROM invoices
GROUP BY invoice_id
HAVING count(*) > 1
