-- uses: taxon_lineage
WITH known AS (
    SELECT DISTINCT ref_id, taxid, upper(substr(seq, start, 11)) AS peptide
    FROM (
        SELECT *, unnest(generate_series(1, length(seq) - 10)) AS start
        FROM ref_seqs SEMI JOIN taxonomy USING (taxid)
        WHERE db_name = 'taxon_protein'
    )
    WHERE regexp_full_match(peptide, '[ACDEFGHIKLMNPQRSTVWY]+')
), asked AS (
    SELECT DISTINCT protein_id, upper(substr(seq, start, 11)) AS peptide
    FROM (SELECT *, unnest(generate_series(1, length(seq) - 10)) AS start FROM catalog_proteins)
), best AS (
    SELECT protein_id, taxid, count(*) AS score
    FROM asked JOIN known USING (peptide)
    GROUP BY protein_id, ref_id, taxid
    QUALIFY rank() OVER (PARTITION BY protein_id ORDER BY score DESC) = 1
), tied AS (
    SELECT protein_id, score, count(*) AS winners FROM best GROUP BY ALL
), ancestors AS (
    SELECT protein_id, ancestor_taxid, count(*) AS winners, min(distance) AS distance
    FROM best JOIN taxon_lineage USING (taxid)
    WHERE score >= 2
    GROUP BY ALL
)
SELECT sample_name, protein_id, if(score >= 2, 'C', 'U') AS call_status,
       arg_min(ancestor_taxid, distance) AS taxid, coalesce(score, 0) AS matches
FROM catalog_proteins LEFT JOIN tied USING (protein_id) LEFT JOIN ancestors USING (protein_id, winners)
GROUP BY sample_name, protein_id, score
