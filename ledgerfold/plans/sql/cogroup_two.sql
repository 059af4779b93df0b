WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY counter_party, listed ORDER BY tier NULLS LAST) + 999) // 1000 AS page_no
    FROM (
        SELECT counter_party, tier, true AS listed FROM tiers
        UNION ALL
        SELECT counter_party, tier, false FROM (SELECT DISTINCT * FROM tier_changes WHERE changed_at IS NOT NULL)
    )
)
SELECT counter_party, page_no,
       coalesce(list(tier ORDER BY tier NULLS LAST) FILTER (listed), []) AS listed_tiers,
       coalesce(list(tier ORDER BY tier NULLS LAST) FILTER (NOT listed), []) AS changed_tiers
FROM numbered
GROUP BY counter_party, page_no
