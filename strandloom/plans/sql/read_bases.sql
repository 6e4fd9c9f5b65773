-- One row per base of the reads before and after cleaning.
-- uses: valid_reads, kept_reads
WITH staged AS (
    SELECT 'before' AS stage, sample_name, read_id, mate, seq, qual FROM valid_reads
    UNION ALL
    SELECT 'after', sample_name, read_id, mate, seq, qual FROM kept_reads
)
SELECT stage, sample_name, read_id, mate, base_pos, seq[base_pos] AS base,
       unicode(qual[base_pos]) - 33 AS quality,
       strpos(seq, 'CTGTCTCTTATA') BETWEEN 1 AND base_pos AS in_adapter
FROM (SELECT *, unnest(generate_series(1, length(seq)))::INTEGER AS base_pos FROM staged)
