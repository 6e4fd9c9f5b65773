WITH firsts AS (
    SELECT * FROM protein_hits
    WHERE db_name = 'marker'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY sample_name, query_id)
)
SELECT sample_name, query_id AS gene_id, regexp_replace(query_id, '_[^_]*$', '') AS contig_id,
       target_id AS marker_id, marker_set
FROM firsts JOIN ref_seqs ON ref_id = target_id
WHERE marker_set IS NOT NULL
