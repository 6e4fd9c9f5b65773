-- uses: clean_reads, read_windows, target_windows
WITH matched AS (
    SELECT sample_name, read_id, db_name
    FROM read_windows JOIN target_windows USING (kmer)
    WHERE db_name IN ('host', 'human')
    GROUP BY sample_name, read_id, mate, strand, db_name, target_id, site - step
    HAVING count(*) >= 2
)
SELECT sample_name, read_id, coalesce(min(db_name), 'kept') AS fate
FROM clean_reads LEFT JOIN matched USING (sample_name, read_id)
GROUP BY ALL
