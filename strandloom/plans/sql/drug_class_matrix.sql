-- uses: drug_class_counts, contig_taxa
SELECT sample_name, contig_id, drug_class, contig_len, taxon_level, classification, args, class_args
FROM drug_class_counts JOIN contig_taxa USING (sample_name, contig_id)
QUALIFY max(class_args) OVER (PARTITION BY drug_class) > 0
