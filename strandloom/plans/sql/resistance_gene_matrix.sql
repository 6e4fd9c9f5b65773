-- uses: resistance_gene_counts, contig_taxa
SELECT sample_name, contig_id, aro_name, contig_len, taxon_level, classification, args, copies
FROM resistance_gene_counts JOIN contig_taxa USING (sample_name, contig_id)
