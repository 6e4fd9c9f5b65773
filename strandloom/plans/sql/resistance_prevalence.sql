-- uses: call_resistance_genes, read_resistance_summary, contig_ranks
SELECT aro_id, coalesce(c.aro_name, r.aro_name) AS aro_name,
       count(DISTINCT c.sample_name) AS assembly_samples, count(DISTINCT r.sample_name) AS read_samples,
       count(DISTINCT c.sample_name) FILTER (r.sample_name IS NOT NULL) AS both_samples,
       count(query_id) AS args, count(DISTINCT taxid) AS genera
FROM (
    FROM call_resistance_genes
    LEFT JOIN (FROM contig_ranks WHERE taxon_rank = 'genus') USING (sample_name, contig_id)
) c
FULL JOIN read_resistance_summary r USING (sample_name, aro_id)
GROUP BY 1, 2
