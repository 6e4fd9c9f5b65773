-- uses: taxon_lineage
WITH paths AS (
    SELECT taxid, string_agg(coalesce(ancestor_name, ''), ';' ORDER BY distance DESC) AS lineage
    FROM taxon_lineage
    GROUP BY ALL
)
SELECT sample_name, seq_kind, taxid, lineage, count(DISTINCT seq_id) AS calls
FROM taxon_calls JOIN paths USING (taxid)
WHERE call_status <> 'U'
GROUP BY ALL
