SELECT * REPLACE (sum_value_arap::BIGINT AS sum_value_arap, sum_value_accr::BIGINT AS sum_value_accr)
FROM ${pair_figures}
WHERE coalesce(max_rating_by_counterparty, sum_value_arap, sum_value_accr) IS NOT NULL
