-- uses: import_binnings, contig_depth
WITH records AS (
    SELECT sample_name, rname AS contig_id, count(*) AS n, count(*) FILTER (flag & 4 = 0) AS mapped
    FROM alignments
    WHERE db_name = 'assembly' AND flag & 2304 = 0
    GROUP BY ALL
)
SELECT sample_name, bin_id, coalesce(sum(mapped), 0)::BIGINT AS mapped_reads,
       100 * mapped_reads / any_value(total) AS pct_reads,
       sum(d.mean_depth * d.contig_len) / sum(d.contig_len) FILTER (d.mean_depth IS NOT NULL)
           AS mean_depth
FROM import_binnings
JOIN contig_depth d USING (sample_name, contig_id)
LEFT JOIN records USING (sample_name, contig_id)
LEFT JOIN (SELECT sample_name, sum(n) AS total FROM records GROUP BY ALL) USING (sample_name)
GROUP BY sample_name, bin_id
