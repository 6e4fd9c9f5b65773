-- uses: read_bases
WITH measured AS (
    SELECT sample_name, mate, count(*)::INTEGER AS length,
           (100 * count(*) FILTER (base IN ('G', 'C')) // count(*))::INTEGER AS gc_percent,
           floor(sum(quality) / count(*))::INTEGER AS mean_quality
    FROM read_bases
    WHERE stage = 'after'
    GROUP BY sample_name, read_id, mate
)
SELECT sample_name, mate, metric, bucket, count(*) AS read_count
FROM measured UNPIVOT (bucket FOR metric IN (length, gc_percent, mean_quality))
GROUP BY ALL
