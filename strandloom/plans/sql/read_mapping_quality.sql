-- uses: deplete_hosts, read_windows, target_windows
WITH sites AS (
    SELECT * FROM target_windows
    WHERE db_name IN ('assembly', 'arg_dna')
    QUALIFY count(*) OVER (
        PARTITION BY db_name, owner, least(kmer, reverse(translate(kmer, 'ACGT', 'TGCA')))
    ) <= 50
), placements AS (
    SELECT sample_name, read_id, mate, db_name, target_id, strand, site - step + 1 AS pos, read_len, target_len,
           count(*)::INTEGER AS seeds
    FROM read_windows JOIN deplete_hosts USING (sample_name, read_id) JOIN sites USING (kmer)
    WHERE fate = 'kept' AND (db_name = 'arg_dna' OR owner = sample_name)
    GROUP BY ALL
    HAVING seeds >= 2
), ranked AS (
    SELECT *, row_number() OVER by_rank AS place, lead(seeds, 1, 0) OVER by_rank AS rival_seeds,
           count(*) OVER (PARTITION BY sample_name, read_id, mate, db_name, seeds) AS best_placements
    FROM placements
    WINDOW by_rank AS (
        PARTITION BY sample_name, read_id, mate, db_name ORDER BY seeds DESC, target_id, pos, strand
    )
)
SELECT sample_name, read_id, mate, db_name, target_id, strand, pos, seeds, rival_seeds, best_placements,
       60 * (seeds - rival_seeds) // seeds AS mapq,
       pos >= 1 AND pos + read_len - 1 <= target_len AS completely_mapped
FROM ranked
WHERE place = 1
