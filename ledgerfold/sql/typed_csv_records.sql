-- The archived records with typed cells, which are null if empty, absent or unreadable.
SELECT source, file_name, line_no, raw_line, header, cells,
       rating AS rating_text,
       value AS value_text,
       if(regexp_full_match(invoice_id, ' *[+-]?[0-9]+ *'), try_cast(invoice_id AS BIGINT), NULL) AS invoice_id,
       nullif(legal_entity, '') AS legal_entity,
       nullif(counter_party, '') AS counter_party,
       if(regexp_full_match(rating, ' *[+-]?[0-9]+ *'), try_cast(rating AS BIGINT), NULL) AS rating,
       nullif(status, '') AS status,
       if(regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS value,
       if(regexp_full_match(tier, ' *[+-]?[0-9]+ *'), try_cast(tier AS BIGINT), NULL) AS tier
FROM ${csv_records}
