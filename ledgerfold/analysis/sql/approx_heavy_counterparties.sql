SELECT counter_party, count(*) AS approx_rows
FROM invoices
WHERE counter_party IS NOT NULL
GROUP BY counter_party
HAVING count(*) * 200 >= (SELECT count(counter_party) FROM invoices)
