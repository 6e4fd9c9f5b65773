-- How often each kept sequence occurs, and the number of reads of its sample and mate.
-- uses: kept_reads
SELECT sample_name, mate, seq, count(*) AS copies,
       sum(count(*)) OVER (PARTITION BY sample_name, mate) AS reads
FROM kept_reads
GROUP BY sample_name, mate, seq
