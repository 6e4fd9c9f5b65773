-- uses: read_shares
SELECT sample_name, sum(calls)::BIGINT AS assigned_reads, count(*) AS richness,
       count(*) FILTER (calls = 1) AS singletons, sum(-p * ln(p)) AS shannon,
       1 - sum(p * p) AS simpson, first(taxon_name ORDER BY calls DESC, taxon_name) AS top_species
FROM read_shares
WHERE taxon_rank = 'species'
GROUP BY ALL
