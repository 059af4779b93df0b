WITH parties AS (
    SELECT counter_party, count(invoice_id) AS invoice_rows, count(listed) AS tier_rows,
           count(DISTINCT tier) AS distinct_tiers,
           coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
           coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
    FROM (SELECT * FROM invoices UNION ALL BY NAME SELECT *, true AS listed FROM tiers)
    GROUP BY counter_party
)
SELECT counter_party,
       CASE WHEN tier_rows = 0 THEN 'missing'
            WHEN distinct_tiers = 0 THEN 'blank'
            WHEN distinct_tiers > 1 THEN 'conflicting'
            WHEN tier_rows > 1 THEN 'repeated'
            WHEN invoice_rows = 0 THEN 'unused'
            ELSE 'ok' END AS finding,
       * EXCLUDE (counter_party)
FROM parties
