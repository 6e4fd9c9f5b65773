-- uses: call_resistance_genes, mobile_contigs, contig_taxa
SELECT sample_name, query_id, contig_id, element_type, aro_id, aro_name, classes,
       count(*) OVER (PARTITION BY sample_name, contig_id) AS element_args, classification
FROM call_resistance_genes
JOIN mobile_contigs USING (sample_name, contig_id)
LEFT JOIN contig_taxa USING (sample_name, contig_id)
