WITH changes AS (SELECT *, date_trunc('month', changed_at)::DATE AS month FROM ${applicable_changes}),
months AS (SELECT DISTINCT month AS month_start FROM changes),
deciding AS (
    SELECT * FROM months JOIN changes ON month <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, invoice_id ORDER BY changed_at DESC, change_id DESC) = 1
),
opening AS (SELECT *, unnest((SELECT list(month_start) FROM months)) AS month_start FROM invoices),
ledgers AS (
    SELECT month_start, legal_entity, status, value FROM opening ANTI JOIN deciding USING (month_start, invoice_id)
    UNION ALL
    SELECT month_start, legal_entity, status, value FROM deciding WHERE op <> 'delete'
)
SELECT month_start, legal_entity,
       count(*) AS invoice_count,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM ledgers
GROUP BY month_start, legal_entity
