-- uses: base_depth
WITH lengths AS (
    SELECT sample_name, contig_id, length(seq) AS contig_len FROM contigs
), measured AS (
    SELECT sample_name, contig_id, sum(coalesce(depth, 0))::BIGINT / count(*) AS mean_depth,
           sum(coalesce(strict, 0))::BIGINT / count(*) AS strict_mean,
           var_samp(coalesce(strict, 0)) AS strict_variance
    FROM (SELECT *, unnest(range(75, contig_len - 75)) AS base FROM lengths)
    LEFT JOIN base_depth USING (sample_name, contig_id, base)
    GROUP BY ALL
)
SELECT * FROM lengths LEFT JOIN measured USING (sample_name, contig_id)
