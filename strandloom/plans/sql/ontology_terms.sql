-- The drug classes, antibiotics and name of each resistance gene.
WITH items AS (
    SELECT aro_id, 'drug_class' AS term_kind, unnest(split(classes, ';')) AS item FROM ontology
    UNION ALL
    SELECT aro_id, 'antibiotic', unnest(split(antibiotics, ';')) FROM ontology
)
SELECT aro_id, term_kind, trim(item, ' ') AS term FROM items WHERE term <> ''
UNION
SELECT aro_id, 'gene', aro_name FROM ontology
