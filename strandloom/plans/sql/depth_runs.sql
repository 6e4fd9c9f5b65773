-- uses: base_depth
SELECT sample_name, contig_id, min(base) AS run_start, max(base) + 1 AS run_end, depth
FROM (
    SELECT *, base - row_number() OVER (PARTITION BY sample_name, contig_id, depth ORDER BY base) AS run
    FROM base_depth
)
GROUP BY sample_name, contig_id, depth, run
