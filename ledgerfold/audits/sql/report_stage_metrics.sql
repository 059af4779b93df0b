WITH matched AS ${listed_invoices},
report AS (
    SELECT grouping(legal_entity, counter_party, tier) AS level_id,
           sum(value) FILTER (status = 'ARAP') AS arap,
           sum(value) FILTER (status = 'ACCR') AS accr
    FROM matched
    GROUP BY GROUPING SETS (
        (legal_entity, counter_party, tier), (legal_entity, counter_party), (legal_entity, tier),
        (legal_entity), (tier), ()
    )
    HAVING count(*) > 0
),
stages(stage, row_count, arap, accr) AS (
    SELECT 'read', count(*), sum(value) FILTER (status = 'ARAP'), sum(value) FILTER (status = 'ACCR') FROM invoices
    UNION ALL
    SELECT 'matched', count(*), sum(value) FILTER (status = 'ARAP'), sum(value) FILTER (status = 'ACCR') FROM matched
    UNION ALL
    SELECT 'detail', count(*), sum(arap), sum(accr) FROM report WHERE level_id = 0
    UNION ALL
    SELECT 'report', count(*), sum(arap), sum(accr) FROM report
)
SELECT stage, row_count, coalesce(arap, 0)::BIGINT AS sum_value_arap, coalesce(accr, 0)::BIGINT AS sum_value_accr
FROM stages
