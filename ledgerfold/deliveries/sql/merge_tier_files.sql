WITH delivered AS (
    SELECT counter_party, tier
    FROM ${typed_csv_records}
    WHERE source = 'tier_csv' AND len(cells) = len(header) AND counter_party IS NOT NULL AND tier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY counter_party ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT counter_party, listed.tier AS old_tier, coalesce(delivered.tier, listed.tier) AS tier,
       CASE WHEN listed.counter_party IS NULL THEN 'inserted'
            WHEN coalesce(delivered.tier, listed.tier) IS DISTINCT FROM listed.tier THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ${smallest_tiers} AS listed FULL JOIN delivered USING (counter_party)
