WITH booked AS (
    SELECT *, date_trunc('month', changed_at)::DATE AS month_start,
           received_at >= month_start + INTERVAL 1 MONTH AS late
    FROM ${bookings}
)
SELECT month_start, legal_entity,
       count(*) AS booking_count,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(value) FILTER (late AND status = 'ARAP'), 0)::BIGINT AS late_arap,
       coalesce(sum(value) FILTER (late AND status = 'ACCR'), 0)::BIGINT AS late_accr,
       greatest(max(received_at)::DATE - last_day(month_start), 0)::INTEGER AS days_until_complete
FROM booked
GROUP BY month_start, legal_entity
