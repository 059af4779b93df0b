WITH RECURSIVE parents AS (
    SELECT counter_party AS node, min(parent_party) AS parent
    FROM party_links
    WHERE parent_party <> counter_party
    GROUP BY counter_party
),
above(start, ancestor) AS (
    SELECT node, parent FROM parents
    UNION
    SELECT start, parent FROM above JOIN parents ON node = ancestor
),
tops AS (
    SELECT start AS counter_party, min(ancestor) AS top
    FROM above
    WHERE ancestor NOT IN (SELECT node FROM parents) OR ancestor IN (SELECT start FROM above WHERE start = ancestor)
    GROUP BY start
)
SELECT coalesce(top, counter_party) AS ultimate_parent,
       count(DISTINCT counter_party) AS counterparties,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM invoices LEFT JOIN tops USING (counter_party)
WHERE counter_party IS NOT NULL
GROUP BY ultimate_parent
