-- uses: validate_sample_sheet, qc_summary, contig_taxa, call_resistance_genes, bin_summary
SELECT sample_name, reads_after_filtering,
       (SELECT count(DISTINCT seq_id) FROM taxon_calls t
        WHERE t.sample_name = s.sample_name AND seq_kind = 'read' AND call_status <> 'U')
           AS classified_reads,
       (SELECT count(*) FROM contig_taxa t WHERE t.sample_name = s.sample_name) AS classified_contigs,
       (SELECT count(*) FROM call_resistance_genes t WHERE t.sample_name = s.sample_name) AS args,
       (SELECT count(*) FROM contig_taxa t SEMI JOIN call_resistance_genes USING (sample_name, contig_id)
        WHERE t.sample_name = s.sample_name) AS matrix_contigs,
       (SELECT count(*) FROM bin_summary t WHERE t.sample_name = s.sample_name) AS bins,
       (SELECT count(*) FROM bin_summary t WHERE t.sample_name = s.sample_name AND is_mag) AS mags
FROM validate_sample_sheet s LEFT JOIN qc_summary USING (sample_name)
WHERE status = 'ok' AND mate = 1
