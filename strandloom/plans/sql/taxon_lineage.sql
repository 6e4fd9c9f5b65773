WITH RECURSIVE walk AS (
    SELECT taxid, [taxid] AS path, parent_taxid FROM taxonomy
    UNION ALL
    SELECT walk.taxid, list_append(path, up.taxid), up.parent_taxid
    FROM walk JOIN taxonomy up ON up.taxid = walk.parent_taxid
    WHERE NOT list_contains(path, up.taxid)
)
SELECT walk.taxid, a.taxid AS ancestor_taxid, (len(path) - 1)::INTEGER AS distance,
       taxon_rank AS ancestor_rank,
       [n.name_text FOR n IN taxon_names IF n.name_class = 'scientific name'][1] AS ancestor_name
FROM walk JOIN taxonomy a ON a.taxid = path[-1]
