-- Compares all pairs of similar length. Two words are one edit apart if, after their common start, the rests are
-- equal once the longer word (or each, at equal length) loses one more character.
WITH names AS (
    SELECT *, translate(trim(counter_party, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS word
    FROM (
        SELECT counter_party, count(*) AS invoice_rows FROM invoices ANTI JOIN tiers USING (counter_party) GROUP BY ALL
        UNION ALL BY NAME
        SELECT * FROM ${smallest_tiers}
    )
    WHERE word <> ''
),
compared AS (
    SELECT missing.counter_party, listed.counter_party AS candidate, listed.tier, missing.invoice_rows,
           missing.word AS a, listed.word AS b,
           len([n FOR n IN range(1, least(length(a), length(b)) + 1) IF left(a, n) = left(b, n)]) AS common
    FROM (SELECT * FROM names WHERE invoice_rows IS NOT NULL) AS missing
    JOIN (SELECT * FROM names WHERE invoice_rows IS NULL) AS listed
        ON abs(length(missing.word) - length(listed.word)) <= 1
)
SELECT counter_party, candidate, (a <> b)::INTEGER AS edits, tier AS candidate_tier, invoice_rows
FROM compared
WHERE substr(a, common + if(length(a) >= length(b), 2, 1)) = substr(b, common + if(length(b) >= length(a), 2, 1))
