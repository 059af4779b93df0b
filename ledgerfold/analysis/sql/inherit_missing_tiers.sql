WITH RECURSIVE own AS (SELECT counter_party AS party, tier FROM ${smallest_tiers} WHERE tier IS NOT NULL),
reached(start, party, hops) AS (
    SELECT DISTINCT counter_party, counter_party, 0 FROM invoices WHERE counter_party IS NOT NULL
    UNION
    SELECT start, parent_party, hops + 1
    FROM reached JOIN party_links ON counter_party = party
    WHERE parent_party IS NOT NULL
        AND party NOT IN (SELECT party FROM own)
        AND hops < (SELECT count(*) FROM party_links)
)
SELECT start AS counter_party, tier, own.party AS source_party, if(tier IS NULL, NULL, hops) AS hops
FROM reached LEFT JOIN own ON own.party = reached.party
QUALIFY row_number() OVER (PARTITION BY start ORDER BY tier IS NULL, reached.hops, tier, own.party) = 1
