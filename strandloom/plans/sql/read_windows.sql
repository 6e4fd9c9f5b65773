-- uses: kept_reads
WITH turned AS (
    SELECT sample_name, read_id, mate, unnest(['+', '-']) AS strand,
           unnest([seq, reverse(translate(seq, 'ACGT', 'TGCA'))]) AS bases
    FROM kept_reads
)
SELECT sample_name, read_id, mate, strand, length(bases) AS read_len, step, substr(bases, step + 1, 21) AS kmer
FROM (SELECT *, unnest(range(length(bases) - 20)) AS step FROM turned)
