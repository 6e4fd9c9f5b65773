-- uses: covered_bases
WITH alleles AS (
    SELECT ref_id AS rname, aro_id, length(seq) AS n FROM ref_seqs WHERE aro_id IS NOT NULL
), covered AS (
    SELECT sample_name, rname, count(DISTINCT base) AS bases
    FROM covered_bases JOIN alleles USING (rname)
    WHERE db_name = 'arg_dna' AND flag & 2308 = 0 AND base BETWEEN 0 AND n - 1
    GROUP BY ALL
), records AS (
    SELECT sample_name, rname, count(*) AS reads, sum(mapq) AS mapq
    FROM alignments
    WHERE db_name = 'arg_dna' AND flag & 2308 = 0
    GROUP BY ALL
), genes AS (
    SELECT sample_name, aro_id, sum(reads)::BIGINT AS mapped_reads,
           round(avg(100 * coalesce(bases, 0) / n), 9) AS mean_pct_covered,
           avg(coalesce(bases, 0)) AS mean_covered_bases, max(n) AS ref_length,
           sum(mapq) / sum(reads) AS mean_mapq
    FROM records JOIN alleles USING (rname) LEFT JOIN covered USING (sample_name, rname)
    GROUP BY ALL
)
SELECT sample_name, aro_id,
       row_number() OVER (
           PARTITION BY sample_name ORDER BY mean_pct_covered DESC, mapped_reads DESC, aro_id
       )::INTEGER AS report_rank,
       mapped_reads, mean_pct_covered, mean_covered_bases, ref_length, mean_mapq,
       aro_name, gene_family, classes, mechanism
FROM genes LEFT JOIN ontology USING (aro_id)
WHERE mean_pct_covered > 15
