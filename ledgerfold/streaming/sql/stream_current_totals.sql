WITH latest AS (
    SELECT * FROM ${applicable_changes}
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT legal_entity, counter_party,
       count(*) AS invoice_count,
       coalesce(max(rating), 0) AS max_rating_by_counterparty,
       coalesce(sum(value) FILTER (status = 'ARAP'), 0)::BIGINT AS sum_value_arap,
       coalesce(sum(value) FILTER (status = 'ACCR'), 0)::BIGINT AS sum_value_accr
FROM latest
WHERE op <> 'delete'
GROUP BY legal_entity, counter_party
