-- uses: call_resistance_genes
SELECT sample_name, contig_id, aro_name,
       sum(count(*)) OVER (PARTITION BY sample_name, contig_id)::BIGINT AS args, count(*) AS copies
FROM call_resistance_genes
GROUP BY sample_name, contig_id, aro_name
