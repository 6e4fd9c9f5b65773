-- uses: ranked_hits, call_resistance_genes
SELECT * EXCLUDE (db_name, kind, top, is_direct, may_rescue),
       top.pident AS best_pident, top.bitscore AS best_bitscore
FROM ranked_hits SEMI JOIN (FROM call_resistance_genes WHERE rescued) USING (sample_name, line_no)
