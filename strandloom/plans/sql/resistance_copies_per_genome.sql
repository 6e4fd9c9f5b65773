-- uses: class_calls, marker_genes, contig_depth
WITH genomes AS (
    SELECT sample_name,
           sum(mean_depth) / (SELECT count(*) FROM ref_seqs WHERE marker_set = 'bacteria') AS depth
    FROM marker_genes JOIN contig_depth USING (sample_name, contig_id)
    WHERE marker_set = 'bacteria'
    GROUP BY sample_name
)
SELECT sample_name, drug_class, count(*) AS args, sum(coalesce(mean_depth, 0)) AS class_depth,
       coalesce(any_value(depth), 0) AS genome_depth,
       class_depth / nullif(genome_depth, 0) AS copies_per_genome
FROM class_calls
LEFT JOIN contig_depth USING (sample_name, contig_id)
LEFT JOIN genomes USING (sample_name)
GROUP BY sample_name, drug_class
