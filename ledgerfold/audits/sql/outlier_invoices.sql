SELECT invoice_id, legal_entity, counter_party, status, value,
       quantile_disc(value, 0.25) OVER peers AS q1,
       quantile_disc(value, 0.75) OVER peers AS q3
FROM invoices
WHERE status IN ('ARAP', 'ACCR') AND value IS NOT NULL
WINDOW peers AS (PARTITION BY counter_party, status)
QUALIFY value < q1 - 3 * (q3::HUGEINT - q1) OR value > q3 + 3 * (q3::HUGEINT - q1)
