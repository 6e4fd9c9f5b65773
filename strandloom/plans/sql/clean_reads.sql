-- uses: kept_reads
SELECT sample_name, read_id, a.seq AS seq1, a.qual AS qual1, b.seq AS seq2, b.qual AS qual2
FROM kept_reads a JOIN kept_reads b USING (sample_name, read_id)
WHERE a.mate = 1 AND b.mate = 2
