-- For each taxon and rank, its nearest ancestor of that rank, and whether the taxon is viral.
-- uses: taxon_lineage
SELECT *, count(*) FILTER (ancestor_name = 'Viruses') OVER (PARTITION BY taxid) > 0 AS is_viral
FROM taxon_lineage
QUALIFY distance = min(distance) OVER (PARTITION BY taxid, ancestor_rank)
