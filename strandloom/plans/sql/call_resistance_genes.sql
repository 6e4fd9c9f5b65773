-- uses: ranked_hits
WITH chosen AS (
    SELECT sample_name, query_id, regexp_replace(query_id, '_[^_]*$', '') AS contig_id, line_no,
           target_id, regexp_extract(target_id, '^CARD:([^_]*)', 1) AS aro_id, pident, evalue,
           bitscore, hit_rank > 1 AS rescued
    FROM ranked_hits
    WHERE is_direct OR (
        may_rescue AND hit_rank <= 10 AND pident >= top.pident * (1 - 0.01::DOUBLE)
        AND bitscore >= top.bitscore * (1 - 0.01::DOUBLE))
    QUALIFY line_no = min(line_no) OVER (PARTITION BY sample_name, query_id)
)
SELECT chosen.*, aro_name, classes, antibiotics FROM chosen LEFT JOIN ontology USING (aro_id)
