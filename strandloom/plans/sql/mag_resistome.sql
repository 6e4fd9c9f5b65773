-- uses: bin_summary, import_binnings, call_resistance_genes, class_calls
SELECT sample_name, bin_id, classification, count(DISTINCT query_id) AS args,
       count(DISTINCT aro_id) AS distinct_genes, count(DISTINCT drug_class) AS class_count,
       coalesce(string_agg(DISTINCT drug_class, '; ' ORDER BY drug_class), '') AS drug_classes
FROM bin_summary
LEFT JOIN import_binnings USING (sample_name, bin_id)
LEFT JOIN call_resistance_genes USING (sample_name, contig_id)
LEFT JOIN class_calls USING (sample_name, contig_id, query_id, aro_id)
WHERE is_mag
GROUP BY ALL
