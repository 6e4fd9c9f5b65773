-- Contigs, bases and N50 of each candidate bin.
-- uses: import_binnings
SELECT sample_name, bin_id, count(*) AS contigs, sum(contig_len)::BIGINT AS bin_size,
       max(contig_len) FILTER (2 * reached >= total) AS n50
FROM (
    SELECT *, sum(contig_len) OVER (PARTITION BY sample_name, bin_id) AS total,
           sum(contig_len) OVER (PARTITION BY sample_name, bin_id ORDER BY contig_len DESC) AS reached
    FROM import_binnings
)
GROUP BY ALL
