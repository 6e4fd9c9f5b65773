WITH tidy AS (
    SELECT DISTINCT trim(sample_name, ' ') AS name, nullif(trim(fq1, ' '), '') AS fq1,
           nullif(trim(fq2, ' '), '') AS fq2
    FROM sample_sheet
    WHERE name <> ''
), judged AS (
    SELECT name AS sample_name, [min(fq1), min(fq2)] AS paths,
           CASE WHEN count(tidy.name) = 0 THEN 'unlisted'
                WHEN count(*) > 1 THEN 'conflict'
                WHEN count(fq1) + count(fq2) < 2 THEN 'missing_path'
                WHEN min(fq1) = min(fq2) THEN 'same_path'
                ELSE 'ok' END AS status
    FROM (SELECT name FROM tidy UNION SELECT sample_name FROM raw_reads) LEFT JOIN tidy USING (name)
    GROUP BY name
)
SELECT sample_name, mate, status, if(status = 'ok', paths[mate], NULL) AS file_path,
       ends_with(file_path, '.gz') AS is_gzip, coalesce(n, 0) AS records
FROM (SELECT *, unnest([1, 2]) AS mate FROM judged)
LEFT JOIN (SELECT sample_name, mate, count(*) AS n FROM raw_reads GROUP BY ALL) USING (sample_name, mate)
