-- The ordered report before its rolled-up keys are labelled.
WITH detail AS ${detail_rows},
report AS (
    SELECT 0 AS level_id, * FROM detail
    UNION ALL
    SELECT grouping(legal_entity, counter_party, tier)::INTEGER, legal_entity, counter_party, tier,
           max(max_rating_by_counterparty), coalesce(sum(sum_value_arap), 0), coalesce(sum(sum_value_accr), 0)
    FROM detail
    GROUP BY GROUPING SETS (
        (legal_entity), (counter_party), (tier), (legal_entity, counter_party), (legal_entity, tier)
    )
    HAVING grouping(tier) = 1 OR tier IS NOT NULL
)
SELECT row_number() OVER (
           ORDER BY list_position([0, 3, 5, 6, 1, 2], level_id), legal_entity, counter_party, tier NULLS LAST
       ) AS row_no, *
FROM report
