-- uses: import_binnings, bin_sizes, marker_genes
WITH copies AS (
    SELECT sample_name, bin_id, marker_set, marker_id, count(*) AS n
    FROM import_binnings JOIN marker_genes USING (sample_name, contig_id)
    GROUP BY ALL
), tallies AS (
    SELECT sample_name, bin_id, marker_set, contigs, bin_size, n50, r,
           count(n) AS u, count(*) FILTER (n > 1) AS d, sum(n) AS t
    FROM (SELECT *, unnest(['bacteria', 'archaea']) AS marker_set FROM bin_sizes)
    LEFT JOIN copies USING (sample_name, bin_id, marker_set)
    LEFT JOIN (SELECT marker_set, count(*) AS r FROM ref_seqs GROUP BY ALL) USING (marker_set)
    GROUP BY ALL
)
SELECT sample_name, bin_id, marker_set,
       if(u = 0, 0, round(u / r - 0.6 * d / u - 0.5 * (t - u) / r, 9)) AS bin_score,
       u AS unique_markers, d AS duplicated_markers, contigs, bin_size, n50
FROM tallies
QUALIFY row_number() OVER (
    PARTITION BY sample_name, bin_id ORDER BY bin_score DESC, marker_set DESC) = 1
