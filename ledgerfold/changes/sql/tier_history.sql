WITH dated AS (
    SELECT counter_party, changed_at, tier FROM tier_changes WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY counter_party, changed_at ORDER BY change_id DESC) = 1
),
events AS (
    SELECT * FROM dated
    UNION ALL
    SELECT counter_party, NULL, tier
    FROM (SELECT counter_party FROM tiers UNION SELECT counter_party FROM dated)
    LEFT JOIN ${smallest_tiers} USING (counter_party)
),
starts AS (
    SELECT * FROM events
    QUALIFY changed_at IS NULL
        OR tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY counter_party ORDER BY changed_at NULLS FIRST)
)
SELECT counter_party, (row_number() OVER timeline)::INTEGER AS period_no, tier,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY counter_party ORDER BY changed_at NULLS FIRST)
