-- uses: read_bases
SELECT sample_name, stage, mate, base_pos, count(*) AS read_count, avg(quality) AS mean_quality,
       avg((base = 'A')::INTEGER) AS share_a, avg((base = 'C')::INTEGER) AS share_c,
       avg((base = 'G')::INTEGER) AS share_g, avg((base = 'T')::INTEGER) AS share_t,
       avg((base = 'N')::INTEGER) AS share_n, avg(in_adapter::INTEGER) AS adapter_share
FROM read_bases
GROUP BY ALL
