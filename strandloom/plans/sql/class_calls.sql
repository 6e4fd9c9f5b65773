-- Each resistance call once for each of its drug classes.
-- uses: call_resistance_genes, ontology_terms
SELECT sample_name, query_id, contig_id, aro_id, term AS drug_class
FROM call_resistance_genes JOIN ontology_terms USING (aro_id)
WHERE term_kind = 'drug_class'
