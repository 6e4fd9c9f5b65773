-- uses: valid_reads, kept_reads
SELECT regexp_replace(
           sample_name, '(\.fastp|\.trimmed|\.fastq|\.gz|_L00[12]_R[12]_001|_S|\.1|\.2).*', ''
       ) AS report_name,
       count(DISTINCT sample_name) AS samples, count(*) AS reads_raw,
       count(k.seq) AS total_sequences, 100 * count(k.seq) / count(*) AS pct_surviving,
       100 * (1 - count(DISTINCT (sample_name, mate, k.seq)) FILTER (k.seq IS NOT NULL)
                  / nullif(count(k.seq), 0)) AS pct_duplicates
FROM valid_reads LEFT JOIN kept_reads k USING (sample_name, read_id, mate)
GROUP BY 1
