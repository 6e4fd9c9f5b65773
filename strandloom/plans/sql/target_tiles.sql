-- Contigs and reference DNA in overlapping tiles, so that cutting a window needs no walk along a chromosome.
-- The owner is the sample of a contig, and empty for a reference.
WITH targets AS (
    SELECT 'assembly' AS db_name, sample_name AS owner, contig_id AS target_id, upper(seq) AS seq FROM contigs
    UNION ALL
    SELECT db_name, '', ref_id, upper(seq) FROM ref_seqs
)
SELECT db_name, owner, target_id, target_len, start, substr(seq, start + 1, 1030) AS tile
FROM (SELECT *, length(seq) AS target_len, unnest(range(0, length(seq), 1000)) AS start FROM targets)
