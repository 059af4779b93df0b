SELECT changed_at::DATE AS booking_day, legal_entity,
       count(*) AS booking_count,
       count(*) FILTER (received_at::DATE > changed_at::DATE) AS late_count,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM ${bookings}
GROUP BY booking_day, legal_entity
