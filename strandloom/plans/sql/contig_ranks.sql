-- For each classified contig and rank, the nearest taxon of that rank at or above its call.
-- uses: taxon_ranks
SELECT DISTINCT sample_name, seq_id AS contig_id, ancestor_rank AS taxon_rank, ancestor_taxid AS taxid,
       ancestor_name AS taxon_name, distance, is_viral
FROM taxon_calls JOIN taxon_ranks USING (taxid)
WHERE seq_kind = 'contig' AND call_status <> 'U'
