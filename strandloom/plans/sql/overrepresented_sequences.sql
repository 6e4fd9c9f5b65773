-- uses: sequence_copies
SELECT sample_name, mate, seq, copies, 100 * copies / reads AS pct_reads
FROM sequence_copies
WHERE copies >= 2 AND 1000 * copies > reads
