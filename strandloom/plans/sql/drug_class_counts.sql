-- uses: call_resistance_genes, ontology_terms, class_calls
WITH cells AS (
    SELECT *, unnest((SELECT list(DISTINCT term) FROM ontology_terms WHERE term_kind = 'drug_class'))
              AS drug_class
    FROM (SELECT sample_name, contig_id, count(*) AS args FROM call_resistance_genes GROUP BY ALL)
)
SELECT sample_name, contig_id, drug_class, args, count(query_id) AS class_args
FROM cells LEFT JOIN class_calls USING (sample_name, contig_id, drug_class)
GROUP BY ALL
