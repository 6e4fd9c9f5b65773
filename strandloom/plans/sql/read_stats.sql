-- uses: valid_reads, read_bases
SELECT sample_name, stage, count(*) FILTER (base_pos = 1) AS total_reads, count(base) AS total_bases,
       avg((quality >= 30)::INTEGER) AS q30_rate, avg((base IN ('G', 'C'))::INTEGER) AS gc_share
FROM (SELECT DISTINCT sample_name, unnest(['before', 'after']) AS stage FROM valid_reads)
LEFT JOIN read_bases USING (sample_name, stage)
GROUP BY ALL
