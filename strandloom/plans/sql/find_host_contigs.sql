-- uses: target_windows
WITH asked AS (
    SELECT owner AS sample_name, target_id AS contig_id, target_len AS contig_len, site AS step,
           unnest([1, -1]) AS direction, unnest([kmer, reverse(translate(kmer, 'ACGT', 'TGCA'))]) AS word
    FROM target_windows
    WHERE db_name = 'assembly'
), met AS (
    SELECT sample_name, contig_id, contig_len, db_name AS host, step, count(*) OVER (
        PARTITION BY sample_name, contig_id, target_id, direction, site - direction * step
    ) AS seeds
    FROM asked JOIN target_windows ON word = kmer
    WHERE db_name IN ('host', 'human')
)
SELECT sample_name, contig_id, contig_len, host, count(DISTINCT step) AS host_windows,
       100 * host_windows / (contig_len - 20) AS pct_host
FROM met
GROUP BY sample_name, contig_id, contig_len, host
HAVING max(seeds) >= 2
QUALIFY row_number() OVER (PARTITION BY sample_name, contig_id ORDER BY host_windows DESC, host) = 1
