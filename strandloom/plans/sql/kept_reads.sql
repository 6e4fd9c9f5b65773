-- Both trimmed mates of the pairs that pass the filters.
-- uses: trimmed_reads
SELECT * EXCLUDE (passes)
FROM trimmed_reads
WHERE passes
QUALIFY count(*) OVER (PARTITION BY sample_name, read_id) = 2
