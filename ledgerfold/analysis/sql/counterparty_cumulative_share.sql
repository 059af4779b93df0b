SELECT counter_party, row_number() OVER ranking AS place, exposure,
       (sum(exposure) OVER ranking)::BIGINT AS running_exposure,
       sum(exposure) OVER ranking / nullif(sum(exposure) OVER (), 0) AS running_share
FROM (
    SELECT counter_party, coalesce(sum(value) FILTER (status IN ('ARAP', 'ACCR')), 0)::BIGINT AS exposure
    FROM invoices
    GROUP BY counter_party
)
WINDOW ranking AS (ORDER BY exposure DESC, counter_party NULLS LAST)
