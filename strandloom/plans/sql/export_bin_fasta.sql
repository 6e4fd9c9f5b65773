-- uses: bin_summary, import_binnings
SELECT sample_name, bin_id, contig_id, if(is_mag, 'mags', 'bins') AS folder, seq
FROM bin_summary
JOIN import_binnings USING (sample_name, bin_id)
JOIN contigs USING (sample_name, contig_id)
