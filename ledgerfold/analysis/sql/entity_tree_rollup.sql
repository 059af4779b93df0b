WITH RECURSIVE members(owner, member) AS (
    SELECT name, name
    FROM (SELECT unnest([legal_entity, parent_entity]) AS name FROM entity_tree UNION SELECT legal_entity FROM invoices)
    WHERE name IS NOT NULL
    UNION
    SELECT owner, legal_entity FROM members JOIN entity_tree ON parent_entity = member
)
SELECT owner AS legal_entity,
       count(DISTINCT member) AS member_count,
       count(invoice_id) AS invoice_count,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM members LEFT JOIN invoices ON invoices.legal_entity = member
GROUP BY owner
