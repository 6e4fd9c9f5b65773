-- uses: ontology_terms
SELECT term_kind, term, count(*) AS genes,
       row_number() OVER (PARTITION BY term_kind ORDER BY term)::INTEGER AS term_order
FROM ontology_terms
GROUP BY term_kind, term
