-- uses: taxon_abundance
SELECT taxid, taxon_rank, taxon_name, count(*) FILTER (seq_kind = 'read') AS read_samples,
       count(*) FILTER (seq_kind = 'contig') AS contig_samples,
       count(*) - count(DISTINCT sample_name) AS both_samples,
       sum(if(seq_kind = 'read', calls, 0))::BIGINT AS read_calls,
       max(pct_calls) FILTER (seq_kind = 'read') AS max_pct_reads
FROM taxon_abundance
WHERE row_kind = 'taxon' AND taxon_rank IN ('species', 'genus')
GROUP BY ALL
