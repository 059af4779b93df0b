WITH RECURSIVE edges(a, b) AS (
    SELECT counter_party, parent_party FROM party_links WHERE parent_party IS NOT NULL
    UNION ALL
    SELECT parent_party, counter_party FROM party_links WHERE parent_party IS NOT NULL
),
reached(party, other) AS (
    SELECT name, name
    FROM (
        SELECT unnest([counter_party, parent_party]) AS name FROM party_links
        UNION SELECT counter_party FROM invoices
    )
    WHERE name IS NOT NULL
    UNION
    SELECT party, b FROM reached JOIN edges ON a = other
),
members AS (SELECT party AS counter_party, min(other) AS group_key FROM reached GROUP BY party),
totals AS (
    SELECT group_key, count(DISTINCT counter_party) AS group_size,
           coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS group_arap,
           coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS group_accr
    FROM members LEFT JOIN invoices USING (counter_party)
    GROUP BY group_key
)
SELECT * FROM members JOIN totals USING (group_key)
