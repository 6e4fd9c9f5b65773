-- uses: trimmed_reads
SELECT * FROM trimmed_reads
