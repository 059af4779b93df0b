WITH numbered AS (
    SELECT counter_party, invoice_id,
           (row_number() OVER (PARTITION BY counter_party ORDER BY invoice_id) + 999) // 1000 AS page_no
    FROM invoices
),
pages AS (SELECT counter_party, page_no, list(invoice_id ORDER BY invoice_id) AS ids FROM numbered GROUP BY ALL),
lists AS (SELECT counter_party, list(tier ORDER BY tier NULLS LAST) AS tier_list FROM tiers GROUP BY ALL)
SELECT counter_party, coalesce(page_no, 1) AS page_no, coalesce(tier_list, []) AS tier_list,
       coalesce(ids, []) AS invoice_ids
FROM pages FULL JOIN lists USING (counter_party)
