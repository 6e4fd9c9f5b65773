-- The contigs on which plasmid or virus markers outnumber both other kinds.
-- uses: marker_genes
WITH votes AS (
    SELECT sample_name, contig_id, count(*) AS marker_count,
           count(*) FILTER (marker_set = 'plasmid') AS p, count(*) FILTER (marker_set = 'virus') AS v
    FROM marker_genes
    GROUP BY ALL
)
SELECT sample_name, contig_id, if(p > v, 'plasmid', 'virus') AS element_type,
       length(seq) AS contig_len, marker_count, greatest(p, v) / marker_count AS marker_share
FROM votes JOIN contigs USING (sample_name, contig_id)
WHERE p <> v AND greatest(p, v) > marker_count - p - v
