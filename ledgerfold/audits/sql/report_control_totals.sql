WITH levels AS (
    SELECT level_id, count(row_no) AS report_rows,
           coalesce(sum(sum_value_arap), 0)::BIGINT AS sum_value_arap,
           coalesce(sum(sum_value_accr), 0)::BIGINT AS sum_value_accr
    FROM (SELECT unnest([0, 1, 2, 3, 5, 6]) AS level_id) LEFT JOIN ${ordered_rows} USING (level_id)
    GROUP BY level_id
)
SELECT *,
       sum_value_arap - (SELECT coalesce(sum(value), 0)::BIGINT FROM invoices WHERE status = 'ARAP') AS arap_gap,
       sum_value_accr - (SELECT coalesce(sum(value), 0)::BIGINT FROM invoices WHERE status = 'ACCR') AS accr_gap
FROM levels
