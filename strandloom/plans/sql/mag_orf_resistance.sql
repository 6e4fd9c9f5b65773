-- uses: reported_orfs, import_binnings, bin_summary
SELECT sample_name, bin_id, orf_id,
       row_number() OVER (
           PARTITION BY sample_name ORDER BY cut_off, bitscore DESC, bin_id, orf_id) AS report_rank,
       contig_id, cut_off, aro_id, aro_name, bitscore, evalue
FROM (SELECT *, regexp_replace(split_part(orf_id, ' ', 1), '_[^_]*$', '') AS contig_id FROM reported_orfs)
JOIN import_binnings USING (sample_name, contig_id)
JOIN bin_summary USING (sample_name, bin_id)
WHERE is_mag
