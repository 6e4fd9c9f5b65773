-- uses: import_binnings, bin_sizes, contig_ranks
WITH shares AS (
    SELECT sample_name, bin_id, taxid, taxon_name, sum(contig_len) AS bases
    FROM import_binnings JOIN contig_ranks USING (sample_name, contig_id)
    WHERE taxon_rank = 'genus'
    GROUP BY ALL
)
SELECT sample_name, bin_id, coalesce(sum(bases), 0)::BIGINT AS classified_bases, count(taxid) AS genera,
       first(taxon_name ORDER BY bases DESC, taxon_name) AS top_genus,
       max(bases) / sum(bases) AS purity
FROM bin_sizes LEFT JOIN shares USING (sample_name, bin_id)
GROUP BY ALL
