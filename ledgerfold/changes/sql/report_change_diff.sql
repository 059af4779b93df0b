WITH figures AS (
    SELECT side, legal_entity, counter_party,
           coalesce(max(rating), 0) AS rating,
           coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS arap,
           coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS accr
    FROM (SELECT 'old' AS side, * FROM invoices UNION ALL BY NAME SELECT 'new' AS side, * FROM ${current_invoices})
    GROUP BY side, legal_entity, counter_party
)
SELECT coalesce(o.legal_entity, n.legal_entity) AS legal_entity,
       coalesce(o.counter_party, n.counter_party) AS counter_party,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       o.rating AS old_max_rating, n.rating AS new_max_rating,
       o.arap AS old_sum_arap, n.arap AS new_sum_arap,
       o.accr AS old_sum_accr, n.accr AS new_sum_accr
FROM (SELECT * FROM figures WHERE side = 'old') AS o
FULL JOIN (SELECT * FROM figures WHERE side = 'new') AS n
    ON o.legal_entity IS NOT DISTINCT FROM n.legal_entity AND o.counter_party IS NOT DISTINCT FROM n.counter_party
WHERE [o.rating, o.arap, o.accr] IS DISTINCT FROM [n.rating, n.arap, n.accr]
