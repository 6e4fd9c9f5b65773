-- uses: contig_overlap_graph
WITH RECURSIVE reach AS (
    SELECT sample_name, contig_id, contig_id AS other FROM contigs
    UNION
    SELECT r.sample_name, r.contig_id, e.dst_contig_id
    FROM reach r JOIN contig_overlap_graph e ON e.sample_name = r.sample_name AND e.src_contig_id = other
)
SELECT r.sample_name, r.contig_id, min(other) AS component_id, count(*) AS component_contigs,
       sum(length(c.seq))::BIGINT AS component_bases,
       EXISTS (
           SELECT 1 FROM contig_overlap_graph e
           WHERE e.sample_name = r.sample_name AND e.src_contig_id = r.contig_id
             AND e.dst_contig_id = r.contig_id AND src_strand = '+' AND dst_strand = '+'
       ) AS is_circular
FROM reach r JOIN contigs c ON c.sample_name = r.sample_name AND c.contig_id = other
GROUP BY r.sample_name, r.contig_id
