-- One row per listed counterparty.
SELECT counter_party, min(tier) AS tier FROM tiers GROUP BY counter_party
