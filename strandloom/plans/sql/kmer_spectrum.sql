-- uses: kept_reads
WITH windows AS (
    SELECT sample_name, substr(seq, unnest(generate_series(1, length(seq) - 30)), 31) AS kmer
    FROM kept_reads
), counted AS (
    SELECT sample_name, count(*) AS occurrences
    FROM windows
    WHERE NOT contains(kmer, 'N')
    GROUP BY sample_name, least(kmer, reverse(translate(kmer, 'ACGT', 'TGCA')))
)
SELECT sample_name, occurrences, count(*) AS kmers FROM counted GROUP BY ALL
