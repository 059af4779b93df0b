-- Every invoice with its tier before and after the tier changes.
WITH latest AS (
    SELECT counter_party, changed_at, tier AS changed_tier FROM tier_changes WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY counter_party ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT invoice.* RENAME (tier AS old_tier), if(changed_at IS NULL, tier, changed_tier) AS new_tier
FROM ${tiered_invoices} AS invoice LEFT JOIN latest USING (counter_party)
