-- uses: class_calls, contig_ranks
WITH organisms AS (
    SELECT * FROM contig_ranks
    WHERE taxon_rank IN ('species', 'genus')
    QUALIFY row_number() OVER (PARTITION BY sample_name, contig_id ORDER BY taxon_rank DESC) = 1
)
SELECT sample_name, taxid, drug_class, coalesce(taxon_rank, 'unclassified') AS taxon_level,
       taxon_name AS organism, count(*) AS args, count(DISTINCT contig_id) AS contigs,
       count(DISTINCT aro_id) AS distinct_genes
FROM class_calls LEFT JOIN organisms USING (sample_name, contig_id)
GROUP BY ALL
