-- Valid reads without adapter and poly-G tail, and whether each passes the filters.
-- uses: valid_reads
WITH cut AS (
    SELECT *, CASE
        WHEN contains(seq, 'CTGTCTCTTATACACATCT') THEN strpos(seq, 'CTGTCTCTTATACACATCT') - 1
        ELSE length(seq) - coalesce(list_max(
            [n FOR n IN range(4, 19) IF ends_with(seq, left('CTGTCTCTTATACACATCT', n))]), 0)
        END AS insert_length
    FROM valid_reads
), trimmed AS (
    SELECT sample_name, read_id, mate,
           regexp_replace(left(seq, insert_length), 'G{10,}$', '') AS bases,
           left(qual, length(bases)) AS qualities
    FROM cut
)
SELECT sample_name, read_id, mate, bases AS seq, qualities AS qual,
       length(bases) >= 30
       AND 10 * len([q FOR q IN split(qualities, '') IF unicode(q) - 33 < 20]) <= 4 * length(bases)
       AND length(bases) - length(replace(bases, 'N', '')) <= 5 AS passes
FROM trimmed
