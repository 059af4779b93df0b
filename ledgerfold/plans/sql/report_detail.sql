SELECT * REPLACE (sum_value_arap::BIGINT AS sum_value_arap, sum_value_accr::BIGINT AS sum_value_accr)
FROM ${detail_rows}
