WITH deciding AS (
    SELECT * FROM tier_changes WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY counter_party, changed_at ORDER BY change_id DESC) = 1
),
booked AS (
    SELECT date_trunc('month', booking.changed_at)::DATE AS month_start, legal_entity, rating, status, value,
           if(deciding.change_id IS NULL, listed.tier, deciding.tier) AS tier
    FROM ${bookings} AS booking
    LEFT JOIN ${smallest_tiers} AS listed ON listed.counter_party = booking.counter_party
    ASOF LEFT JOIN deciding
        ON deciding.counter_party = booking.counter_party AND deciding.changed_at <= booking.changed_at
)
SELECT month_start,
       (4 * grouping(legal_entity) + 2 + grouping(tier))::INTEGER AS level_id,
       if(grouping(legal_entity) = 1, 'Total', legal_entity) AS legal_entity,
       if(grouping(tier) = 1, 'Total', tier::VARCHAR) AS tier,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM booked
GROUP BY month_start, CUBE (legal_entity, tier)
