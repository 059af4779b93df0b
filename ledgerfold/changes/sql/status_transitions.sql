WITH versions AS (
    SELECT DISTINCT *, false AS disputed FROM ${applicable_changes}
    UNION ALL BY NAME
    SELECT invoice_id, 'insert' AS op, count(*) > 1 AS disputed, if(count(*) > 1, NULL, min(status)) AS status
    FROM (SELECT DISTINCT invoice_id, status FROM invoices)
    GROUP BY invoice_id
), steps AS (
    SELECT *, lag(op) OVER history AS earlier_op, lag(status) OVER history AS from_status,
           lag(disputed) OVER history AS from_disputed
    FROM versions
    WINDOW history AS (PARTITION BY invoice_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT legal_entity, from_status, status AS to_status, from_disputed,
       count(*) AS change_count,
       coalesce(sum(value), 0)::BIGINT AS sum_value
FROM steps
WHERE op <> 'delete' AND earlier_op <> 'delete' AND (from_disputed OR status IS DISTINCT FROM from_status)
GROUP BY legal_entity, from_status, to_status, from_disputed
