-- uses: sequence_copies
SELECT sample_name, mate, copies, count(*) AS sequences, 100 * sum(copies) / reads AS pct_reads
FROM sequence_copies
GROUP BY sample_name, mate, copies, reads
