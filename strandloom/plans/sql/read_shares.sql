-- Each taxon's share of the read calls that its sample has at that rank.
-- uses: taxon_abundance
SELECT *, calls / sum(calls) OVER (PARTITION BY sample_name, taxon_rank) AS p
FROM taxon_abundance
WHERE seq_kind = 'read' AND row_kind = 'taxon'
